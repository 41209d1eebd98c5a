-- uses: stored_requests
SELECT client_ip, max(recent) AS peak_load, first(request_time ORDER BY recent DESC, request_time) AS peak_at,
       count(*) FILTER (recent >= 20) AS burst_requests, count(*) AS requests
FROM (SELECT *, count(*) OVER (PARTITION BY client_ip ORDER BY epoch_us(request_time) RANGE 9999999 PRECEDING) AS recent
      FROM stored_requests WHERE client IS NOT NULL AND request_time IS NOT NULL)
GROUP BY ALL
HAVING peak_load >= 20
