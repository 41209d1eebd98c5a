-- uses: object_layouts, appended_records, stored_requests
WITH redelivered AS (
    SELECT file_name, min(uri) AS uri FROM object_layouts
    WHERE uri IN (SELECT uri FROM log_lines) AND file_name IN (SELECT file_name FROM loaded_requests)
    GROUP BY ALL
), earlier AS (
    SELECT destination, file_name, count(*) AS n, sum(known_bytes) AS bytes
    FROM stored_requests JOIN redelivered USING (file_name) GROUP BY ALL
), later AS (
    SELECT destination, file_name, count(*) AS n, sum(greatest(total_bytes, 0)) AS bytes
    FROM appended_records JOIN redelivered USING (file_name, uri) WHERE rule_set = 'current' GROUP BY ALL
)
SELECT destination, file_name, coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, 0) AS rows_after,
       coalesce(earlier.bytes, 0) AS bytes_before, coalesce(later.bytes, 0) AS bytes_after
FROM earlier FULL JOIN later USING (destination, file_name)
