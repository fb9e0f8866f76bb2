WITH periods AS (
    SELECT customer_id, record_start_ts, record_end_ts, count(*) AS copies,
           coalesce(record_end_ts < record_start_ts, true) AS bad
    FROM party_versions
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), chained AS (
    SELECT *, lag(record_end_ts) OVER (
        PARTITION BY customer_id, bad ORDER BY record_start_ts, record_end_ts
    ) AS previous_end
    FROM periods
)
SELECT customer_id, sum(copies)::BIGINT AS row_count, row_count - count(*) AS repeated_periods,
       count(*) FILTER (record_end_ts = TIMESTAMP '5999-01-01') AS open_periods,
       count(*) FILTER (bad) AS bad_periods,
       count(*) FILTER (NOT bad AND record_start_ts > previous_end) AS gap_count,
       count(*) FILTER (NOT bad AND record_start_ts < previous_end) AS overlap_count,
       open_periods <= 1
           AND repeated_periods + bad_periods + gap_count + overlap_count = 0 AS is_sound
FROM chained
GROUP BY customer_id
