SELECT effective_ts::DATE AS effective_date,
       if(address_kind IN ('street_address', 'mail_address'), address_kind, 'other')
           AS address_kind,
       count(*) AS notice_count,
       count(*) - count(address_line) AS withdrawn_count,
       count(*) FILTER (received_ts > effective_ts + INTERVAL 168 HOURS) AS backdated_count,
       max(received_ts) AS last_received_ts
FROM (SELECT DISTINCT * FROM address_notices)
WHERE effective_ts IS NOT NULL
GROUP BY ALL
