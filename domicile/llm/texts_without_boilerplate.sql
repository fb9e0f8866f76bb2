WITH split AS MATERIALIZED (
    SELECT doc_id, source, row_number() OVER () AS page,
           count(*) OVER (PARTITION BY source) AS pages,
           CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines
    FROM documents
), page_lines AS (
    SELECT source, page, pages,
           unnest(list_transform(lines, lambda line: trim(line, E' \t\r'))) AS line
    FROM split
), repeated AS (
    SELECT source, line, count(DISTINCT page) AS n
    FROM page_lines
    WHERE line <> ''
    GROUP BY source, line, pages
    HAVING n >= 2 AND n / pages > 0.02
), weighed AS (
    SELECT source, line, n, pages,
           sum(if(n IS NULL, length(line), 0)) OVER (PARTITION BY page) AS own,
           sum(if(n < 5, length(line), 0)) OVER (PARTITION BY page) AS shared
    FROM page_lines LEFT JOIN repeated USING (source, line)
), boilerplate AS (
    SELECT source, list(DISTINCT line) AS common
    FROM weighed
    WHERE n >= 5 OR (n >= 2 AND own >= shared) OR (n * 2 > pages AND own > 0)
    GROUP BY source
), filtered AS (
    SELECT doc_id, source, lines,
           list_filter(lines, lambda line:
                       NOT list_contains(coalesce(common, []), trim(line, E' \t\r'))) AS kept
    FROM split LEFT JOIN boilerplate USING (source)
)
SELECT doc_id, source, len(lines) AS n_lines, len(lines) - len(kept) AS n_dropped_lines,
       coalesce(array_to_string(kept, chr(10)), '') AS kept_text
FROM filtered
