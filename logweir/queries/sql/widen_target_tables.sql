-- uses: route_requests, canonical_lines
WITH appended AS (
    SELECT destination, to_json(c) AS record
    FROM route_requests JOIN canonical_lines AS c USING (uri, line_no) WHERE disposition = 'loaded'
), added AS (
    SELECT destination, column_name
    FROM target_tables, (SELECT column_name FROM (DESCRIBE loaded_requests))
    WHERE column_name NOT IN ('layout', 'dataset', 'table_name') AND NOT list_contains(column_names, column_name)
), stored AS (
    SELECT dataset || '.' || table_name AS destination, count(*) AS n FROM loaded_requests GROUP BY ALL
)
SELECT destination, column_name, coalesce(n, 0) AS old_rows, count(record) AS new_rows,
       count(*) FILTER (json_extract_string(record, column_name) NOT IN ('', '-')) AS gained_values
FROM added LEFT JOIN stored USING (destination) LEFT JOIN appended USING (destination)
GROUP BY ALL
