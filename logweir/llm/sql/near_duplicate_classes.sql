WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([coalesce(array_to_string(words[i : i + 4], ' '), '')
                                  FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS grams
    FROM split
), members AS (
    SELECT doc_id, len(grams) AS size, unnest(grams) AS gram FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members AS a JOIN members AS b USING (gram)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
