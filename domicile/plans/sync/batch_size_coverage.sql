-- A pair meets if its later image is no further than the end of the earlier one's last batch.
WITH pairs AS (
    SELECT common_key_column,
           least(alerts.scn, cases.scn) AS earlier, greatest(alerts.scn, cases.scn) AS later
    FROM alerts JOIN cases USING (common_key_column)
    WHERE earlier >= 0 AND later <= (SELECT nullif(max(current_scn), 0) FROM scn_marks)
)
SELECT batch_size, count(DISTINCT common_key_column) AS source_keys,
       count(DISTINCT common_key_column)
           FILTER (later <= (earlier // batch_size + 1) * batch_size) AS synced_keys
FROM pairs, (VALUES (10000), (100000), (1000000)) AS sizes(batch_size)
GROUP BY batch_size
