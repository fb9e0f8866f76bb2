-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per character.
WITH lines AS (
    SELECT customer_id, record_start_ts AS changed_ts, street_address_1 AS new_line,
           array_to_string([
               CASE word WHEN 'st' THEN 'street' WHEN 'rd' THEN 'road' WHEN 'ln' THEN 'lane'
                         WHEN 'ave' THEN 'avenue' WHEN 'dr' THEN 'drive'
                         WHEN 'blvd' THEN 'boulevard' WHEN 'sq' THEN 'square' ELSE word END
               FOR word IN regexp_extract_all(
                   lower(nfc_normalize(street_address_1)), '[\pL\p{Nd}]+'
               )
           ], ' ') AS new_standard
    FROM party_versions
    WHERE customer_id IS NOT NULL AND record_start_ts IS NOT NULL AND street_address_1 IS NOT NULL
), changes AS (
    SELECT *, lag(new_line) OVER w AS old_line, lag(new_standard) OVER w AS old_standard
    FROM lines
    WINDOW w AS (PARTITION BY customer_id ORDER BY changed_ts, new_line)
    QUALIFY old_line <> new_line
), alphabets AS (
    SELECT *, array_to_string(list_distinct(split(old_standard || new_standard, '')), '') AS used,
           array_to_string([chr(code::INT) FOR code IN range(1, length(used) + 1)], '') AS bytes
    FROM changes
)
SELECT customer_id, changed_ts, old_line, new_line, new_standard,
       CASE WHEN old_standard = new_standard THEN 'cosmetic'
            WHEN '' IN (old_standard, new_standard) THEN 'blank'
            WHEN levenshtein(
                translate(old_standard, used, bytes), translate(new_standard, used, bytes)
            ) <= 2 THEN 'typo'
            ELSE 'move' END AS verdict
FROM alphabets
