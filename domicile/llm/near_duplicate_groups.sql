WITH RECURSIVE texts AS (
    SELECT text, min(doc_id) AS least_id, row_number() OVER (ORDER BY text) AS node,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
    GROUP BY text
), shingles AS (
    SELECT DISTINCT node,
           unnest(list_transform(generate_series(1, greatest(len(words) - 1, 1)),
                                 lambda n: array_to_string(words[n:n + 1], ' '))) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT node, count(*) AS n_shingles FROM shingles GROUP BY node
), overlap AS (
    SELECT one.node AS a, other.node AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM overlap JOIN sizes one ON one.node = a JOIN sizes other ON other.node = b
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
), reached(node, least_id) AS (
    SELECT node, least_id FROM texts
    UNION
    SELECT b, least_id FROM reached JOIN links ON a = node
), components AS (
    SELECT node, min(least_id) AS least_id FROM reached GROUP BY node
)
SELECT doc_id,
       coalesce(sizes.n_shingles, 0) AS n_shingles,
       CASE WHEN sizes.node IS NULL THEN doc_id ELSE components.least_id END AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM documents
JOIN texts ON texts.text = coalesce(documents.text, '')
JOIN components ON components.node = texts.node
LEFT JOIN sizes ON sizes.node = texts.node
