-- uses: stored_requests
WITH pairs AS (
    SELECT *, lag(layout) OVER viewer AS from_layout, lag(is_server_error) OVER viewer AS left_error,
           lag(request_time) OVER viewer AS left_at
    FROM stored_requests WHERE client IS NOT NULL AND request_time IS NOT NULL
    WINDOW viewer AS (PARTITION BY client_ip, table_name ORDER BY request_time, layout, http_status_code NULLS FIRST)
)
SELECT table_name, from_layout, layout AS to_layout, count(*) AS switches, count(*) FILTER (left_error) AS after_error,
       count(*) FILTER (left_error AND is_success) AS recovered, count(DISTINCT client_ip) AS clients
FROM pairs
WHERE from_layout <> layout AND request_time <= left_at + INTERVAL 60 SECOND
GROUP BY ALL
