-- uses: stored_requests
WITH failures AS (
    SELECT layout, http_status_code,
           (SELECT min(epoch_us(cure.request_time) - epoch_us(failure.request_time)) / 1000
            FROM stored_requests AS cure
            WHERE cure.is_success AND cure.client_ip = failure.client_ip AND cure.request_path = failure.request_path
              AND cure.request_time BETWEEN failure.request_time AND failure.request_time + INTERVAL 60 SECOND) AS wait_ms
    FROM stored_requests AS failure
    WHERE is_error AND client IS NOT NULL AND request_time IS NOT NULL AND request_path NOT IN ('', '-')
)
SELECT layout, http_status_code, count(*) AS failures, count(wait_ms) AS recovered, avg(wait_ms) AS mean_wait_ms
FROM failures
GROUP BY ALL
