-- uses: classified_lines
WITH RECURSIVE hosts AS (
    SELECT list_distinct(regexp_split_to_array(host, '[^a-z0-9]')) AS words, service, count(*) AS n
    FROM classified_lines WHERE is_data GROUP BY host, service
), covers AS (
    SELECT * FROM (SELECT unnest(words) AS word, * FROM hosts)
    WHERE length(word) >= 4
    QUALIFY bool_and(service = 'nomatch') OVER (PARTITION BY word)
), picks AS (
    SELECT CAST([] AS VARCHAR[]) AS chosen, CAST(0 AS BIGINT) AS new_lines
    UNION ALL
    (SELECT list_append(chosen, word), CAST(sum(n) AS BIGINT)
     FROM picks, covers WHERE len(chosen) < 10 AND NOT list_has_any(words, chosen)
     GROUP BY chosen, word ORDER BY sum(n) DESC, word LIMIT 1)
)
SELECT CAST(len(chosen) AS INTEGER) AS round_no, chosen[-1] AS needle, new_lines,
       sum(new_lines) OVER (ORDER BY len(chosen)) / (SELECT sum(n) FROM hosts WHERE service = 'nomatch') AS covered_share
FROM picks WHERE len(chosen) > 0
