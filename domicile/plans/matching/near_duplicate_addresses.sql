-- DuckDB counts edits in bytes, so each area's lines are respelled with one byte per character.
WITH written(country, postal_code, text) AS (
    SELECT street_country_code, street_postal_code, street_address_1 FROM party_versions
    UNION
    SELECT country_code, postal_code, address_line_1_text FROM party_addresses
), places AS (
    SELECT DISTINCT upper(country) AS country_code, postal_code,
           trim(regexp_replace(lower(text), '[[:space:]]+', ' ', 'g'), ' ') AS line
    FROM written
    WHERE line <> ''
), alphabets AS (
    SELECT country_code, postal_code, string_agg(DISTINCT letter, '') AS used
    FROM (SELECT *, unnest(split(line, '')) AS letter FROM places)
    GROUP BY ALL
), respelled AS MATERIALIZED (
    SELECT *, translate(
        line, used, array_to_string([chr(code::INT) FOR code IN range(1, length(used) + 1)], '')
    ) AS bytes
    FROM places JOIN alphabets USING (country_code, postal_code)
)
SELECT country_code, postal_code, a.line AS line_a, b.line AS line_b,
       levenshtein(a.bytes, b.bytes) AS distance
FROM respelled AS a JOIN respelled AS b USING (country_code, postal_code)
WHERE line_a < line_b AND abs(length(line_a) - length(line_b)) <= 2 AND distance <= 2
