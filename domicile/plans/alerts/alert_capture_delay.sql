WITH captured AS (
    SELECT changed_ts, (SELECT min(read_ts) FROM scn_marks WHERE current_scn >= scn) AS captured_ts
    FROM (SELECT DISTINCT * FROM alerts)
    WHERE changed_ts IS NOT NULL
), delays AS (
    SELECT changed_ts::DATE AS change_date,
           date_sub('second', date_trunc('second', changed_ts), date_trunc('second', captured_ts))
               AS delay
    FROM captured
)
SELECT change_date, count(*) AS image_count, count(*) - count(delay) AS pending_count,
       count(*) FILTER (delay > 172800) AS late_count,
       max(delay) AS max_delay_seconds, avg(delay) AS mean_delay_seconds
FROM delays
GROUP BY change_date
