-- uses: appended_records
WITH sides AS (
    SELECT *, true AS is_new FROM appended_records WHERE rule_set = 'current'
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM loaded_requests
), cells AS (
    SELECT layout, is_new,
           unnest(['http_status_code', 'request_host', 'response_content_type', 'user_agent',
                   'error_code', 'protocol_type', 'request_method', 'edge_ip']) AS column_name,
           unnest([http_status_code::VARCHAR, request_host, response_content_type, user_agent,
                   error_code, protocol_type, request_method, edge_ip]) AS text
    FROM sides
), counts AS (
    SELECT layout, column_name, coalesce(nullif(text, ''), '-') AS value,
           count(*) FILTER (NOT is_new) AS olds, count(*) FILTER (is_new) AS news
    FROM cells GROUP BY ALL
), totals AS (
    SELECT layout, column_name, sum(olds)::BIGINT AS old_rows, sum(news)::BIGINT AS new_rows
    FROM counts GROUP BY ALL
)
SELECT layout, column_name, old_rows, new_rows,
       sum(abs(olds / nullif(old_rows, 0) - news / new_rows)) / 2 AS distance,
       coalesce(sum(news) FILTER (olds = 0), 0)::BIGINT AS unseen_rows,
       count(*) FILTER (olds = 0) AS unseen_values,
       first(value ORDER BY news DESC, value) FILTER (olds = 0) AS top_unseen
FROM counts JOIN totals USING (layout, column_name)
WHERE new_rows > 0
GROUP BY layout, column_name, old_rows, new_rows
