WITH periods AS (
    SELECT * EXCLUDE (address_start_date, address_end_date),
           CASE WHEN regexp_full_match(address_start_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_start_date AS DATE) END AS address_start_date,
           CASE WHEN regexp_full_match(address_end_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(address_end_date AS DATE) END AS address_end_date
    FROM address_periods
), located AS (
    SELECT customer_id, address_start_date,
           upper(country_code) AS to_country, upper(state_code) AS to_state
    FROM periods
    WHERE customer_id IS NOT NULL AND address_start_date IS NOT NULL
        AND country_code IS NOT NULL AND state_code IS NOT NULL
), steps AS (
    SELECT *, lag(to_country) OVER w AS from_country, lag(to_state) OVER w AS from_state
    FROM located
    WINDOW w AS (PARTITION BY customer_id ORDER BY address_start_date, to_country, to_state)
), flows AS (
    SELECT year(address_start_date) AS move_year, from_country, from_state, to_country, to_state,
           count(*) AS move_count
    FROM steps
    WHERE from_country <> to_country OR from_state <> to_state
    GROUP BY ALL
)
SELECT flows.*, flows.move_count - coalesce(back.move_count, 0) AS net_moves,
       flows.move_count / sum(flows.move_count) OVER (
           PARTITION BY flows.move_year, flows.from_country, flows.from_state
       ) AS outflow_share
FROM flows LEFT JOIN flows AS back
    ON flows.move_year = back.move_year
    AND flows.from_country = back.to_country AND flows.from_state = back.to_state
    AND flows.to_country = back.from_country AND flows.to_state = back.from_state
