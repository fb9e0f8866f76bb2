WITH spelled AS (
    SELECT 'exact' AS matching, *, customer_type_desc AS in_lower, customer_type_desc AS in_upper,
           customer_type_desc = 'Individual' AS is_individual
    FROM party_versions
    UNION ALL
    SELECT 'any_case', *, lower(customer_type_desc), upper(customer_type_desc),
           upper(customer_type_desc) = 'INDIVIDUAL'
    FROM party_versions
), versions AS (
    SELECT *, street_address_1 IS NOT NULL AS street, mailing_address_1 IS NOT NULL AS mailing
    FROM spelled
)
SELECT matching,
       CASE WHEN street AND in_lower = 'individual' THEN 'HOM'
            WHEN street AND in_lower = 'organization' THEN 'ROA'
            WHEN mailing AND in_lower IN ('individual', 'organization') THEN 'COM'
            ELSE 'UNKNOWN' END AS strict_code,
       CASE WHEN street AND in_upper = 'INDIVIDUAL' THEN 'HOM'
            WHEN street AND in_upper = 'ORGANIZATION' THEN 'ROA'
            WHEN mailing THEN 'COM' END AS any_mailing_code,
       CASE WHEN street AND is_individual THEN 'HOM'
            WHEN street THEN 'ROA'
            WHEN mailing THEN 'COM' END AS default_org_code,
       count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
FROM versions
GROUP BY ALL
