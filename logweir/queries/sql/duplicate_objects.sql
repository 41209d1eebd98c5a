SELECT uri, first(uri) OVER (PARTITION BY texts ORDER BY arrived_at NULLS LAST, uri) AS original_uri,
       len(texts) AS line_count, count(*) OVER (PARTITION BY texts) AS group_size
FROM (SELECT uri, list(line ORDER BY line_no) AS texts FROM log_lines GROUP BY uri)
LEFT JOIN log_objects USING (uri)
QUALIFY uri <> original_uri
