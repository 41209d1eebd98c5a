-- uses: trimmed_lines
WITH RECURSIVE holdings AS (
    SELECT uri, text, count(*) AS copies FROM trimmed_lines WHERE is_data GROUP BY ALL
), links AS (
    SELECT a.uri, b.uri AS other FROM holdings AS a JOIN holdings AS b USING (text)
    WHERE a.uri <> b.uri GROUP BY ALL HAVING count(*) >= 3
), reached AS (
    FROM links
    UNION
    SELECT reached.uri, links.other FROM reached JOIN links ON reached.other = links.uri
), members AS (
    SELECT uri, least(uri, min(other)) AS group_uri FROM reached GROUP BY uri
)
SELECT *
FROM members JOIN (SELECT group_uri, count(DISTINCT uri) AS group_size, CAST(sum(copies) AS BIGINT) AS group_lines,
                          count(DISTINCT text) AS distinct_lines
                   FROM members JOIN holdings USING (uri) GROUP BY ALL) USING (group_uri)
