-- uses: classified_lines
SELECT layout, CAST(row_number() OVER (PARTITION BY layout ORDER BY line_count DESC, host) AS INTEGER) AS place,
       * EXCLUDE (layout), line_count / sum(line_count) OVER (PARTITION BY layout) AS share
FROM (SELECT layout, host, count(*) AS line_count, count(DISTINCT uri) AS objects, min(path) AS example_path
      FROM classified_lines WHERE is_data AND service = 'nomatch' GROUP BY ALL)
QUALIFY place <= 20
