WITH bases AS (
    SELECT *
    FROM party_versions
    WHERE record_end_ts = TIMESTAMP '5999-01-01' AND record_start_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY record_start_ts DESC, street_address_1 DESC, mailing_address_1 DESC
    ) = 1
), applying AS (
    SELECT customer_id, effective_ts, address_kind, notice_id, address_line
    FROM address_notices JOIN bases USING (customer_id)
    WHERE effective_ts > record_start_ts AND address_kind IN ('street_address', 'mail_address')
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, effective_ts, address_kind
        ORDER BY notice_id DESC
    ) = 1
), starts AS (
    SELECT customer_id, effective_ts AS since,
           lead(effective_ts, 1, TIMESTAMP '5999-01-01')
               OVER (PARTITION BY customer_id ORDER BY effective_ts) AS until
    FROM applying
    GROUP BY customer_id, effective_ts
), closings AS (
    SELECT customer_id AS closed_id, min(since) AS closes_at FROM starts GROUP BY customer_id
), merged AS (
    SELECT starts.*,
           if(street.notice_id IS NULL, street_address_1, street.address_line) AS street_line,
           if(mail.notice_id IS NULL, mailing_address_1, mail.address_line) AS mailing_line,
           'inserted' AS action
    FROM starts
    JOIN bases ON starts.customer_id = bases.customer_id
    ASOF LEFT JOIN (FROM applying WHERE address_kind = 'street_address') AS street
        ON starts.customer_id = street.customer_id AND since >= street.effective_ts
    ASOF LEFT JOIN (FROM applying WHERE address_kind = 'mail_address') AS mail
        ON starts.customer_id = mail.customer_id AND since >= mail.effective_ts
    UNION ALL
    SELECT customer_id, record_start_ts, coalesce(closes_at, record_end_ts),
           street_address_1, mailing_address_1, if(closes_at IS NULL, 'kept', 'closed')
    FROM party_versions
    LEFT JOIN closings ON customer_id = closed_id AND record_end_ts = TIMESTAMP '5999-01-01'
)
SELECT customer_id,
       strftime(since, '%Y-%m-%d %H:%M:%S') AS record_start_ts,
       strftime(until, '%Y-%m-%d %H:%M:%S') AS record_end_ts,
       street_line AS street_address_1, mailing_line AS mailing_address_1, action
FROM merged
