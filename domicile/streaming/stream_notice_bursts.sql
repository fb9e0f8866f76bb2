WITH marked AS (
    SELECT *, row_number() OVER w AS notice_no,
           if(received_ts > lag(received_ts) OVER w + INTERVAL 30 MINUTES, 1, 0) AS after_pause
    FROM (SELECT DISTINCT * FROM address_notices)
    WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY received_ts, notice_id)
), numbered AS (
    SELECT *, sum(after_pause) OVER (PARTITION BY customer_id ORDER BY notice_no) AS burst_no
    FROM marked
)
SELECT customer_id, min(received_ts) AS first_ts, max(received_ts) AS last_ts,
       count(*) AS notice_count, last(notice_id ORDER BY notice_no) AS last_notice_id,
       last(address_line ORDER BY notice_no) AS last_address_line
FROM numbered
GROUP BY customer_id, burst_no
HAVING notice_count > 1
