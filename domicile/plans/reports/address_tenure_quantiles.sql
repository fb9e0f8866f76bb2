WITH periods AS (
    SELECT * EXCLUDE (address_start_date, address_end_date),
           CASE WHEN regexp_full_match(address_start_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_start_date AS DATE) END AS address_start_date,
           CASE WHEN regexp_full_match(address_end_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_end_date AS DATE) END AS address_end_date
    FROM address_periods
), lengths AS (
    SELECT coalesce(upper(country_code), 'UNKNOWN') AS country,
           list_sort(list(address_end_date - address_start_date + 1)) AS days
    FROM (SELECT DISTINCT * FROM periods)
    WHERE address_start_date <= address_end_date AND address_end_date <> DATE '5999-01-01'
    GROUP BY country
)
SELECT country AS country_code, len(days) AS period_count, days[-1] AS max_days,
       days[(25 * len(days) + 99) // 100] AS p25_days,
       days[(50 * len(days) + 99) // 100] AS p50_days,
       days[(75 * len(days) + 99) // 100] AS p75_days,
       days[(95 * len(days) + 99) // 100] AS p95_days
FROM lengths
