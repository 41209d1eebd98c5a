-- uses: stored_requests
WITH marked AS (
    SELECT *, request_time > lag(request_time) OVER viewer + INTERVAL 30 MINUTE AS opens
    FROM stored_requests WHERE client IS NOT NULL AND request_time IS NOT NULL
    WINDOW viewer AS (PARTITION BY client_ip, table_name ORDER BY request_time)
)
SELECT client_ip, table_name, min(request_time) AS session_start, max(request_time) AS session_end,
       count(*) AS requests, sum(known_bytes) AS bytes, count(*) FILTER (is_server_error) AS server_errors,
       CAST(count(DISTINCT layout) AS INTEGER) AS cdns
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_ip, table_name ORDER BY request_time) AS session_no
      FROM marked)
GROUP BY client_ip, table_name, session_no
