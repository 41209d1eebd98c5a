-- uses: stored_requests
SELECT CAST(3 - grouping(date_start) - grouping(layout) - grouping(table_name) AS INTEGER) AS depth,
       date_start, layout, table_name, count(*) AS requests, sum(known_bytes) AS bytes,
       count(DISTINCT client) AS clients, count(*) FILTER (is_error AND NOT is_server_error) AS client_errors,
       count(*) FILTER (is_server_error) AS server_errors
FROM stored_requests
GROUP BY ROLLUP (date_start, layout, table_name)
HAVING count(*) > 0
