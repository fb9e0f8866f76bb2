SELECT *, original_column_alert::BIGINT * 2 AS processed_column_alert FROM alerts
