SELECT *, original_column_case::BIGINT + 10 AS processed_column_case FROM cases
