WITH earlier AS (
    SELECT party_entity_number, address_line_1_text, postal_code, country_code
    FROM party_addresses
    WHERE party_entity_number IS NOT NULL AND address_start_date <= TIMESTAMP '2024-01-01'
        AND (address_end_date > TIMESTAMP '2024-01-01' OR address_end_date IS NULL)
), later AS (
    SELECT party_entity_number, address_line_1_text, postal_code, country_code
    FROM party_addresses
    WHERE party_entity_number IS NOT NULL AND address_start_date <= TIMESTAMP '2025-01-01'
        AND (address_end_date > TIMESTAMP '2025-01-01' OR address_end_date IS NULL)
), changes AS (
    SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
)
SELECT *,
       CASE WHEN party_entity_number NOT IN (SELECT party_entity_number FROM earlier) THEN 'new'
            WHEN party_entity_number NOT IN (SELECT party_entity_number FROM later) THEN 'gone'
            ELSE 'continuing' END AS party_status
FROM changes
