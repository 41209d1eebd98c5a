-- uses: stored_requests
WITH usable AS (
    FROM stored_requests WHERE client IS NOT NULL AND request_time IS NOT NULL
), sightings AS (
    SELECT client_ip AS seen_ip, request_time AS seen, min(asnum) AS network
    FROM usable WHERE asnum IS NOT NULL GROUP BY ALL
)
SELECT client_ip, request_time, requests,
       if(seen >= request_time - INTERVAL 72 HOUR, network, NULL) AS asnum,
       if(seen >= request_time - INTERVAL 72 HOUR, seen, NULL) AS seen_at
FROM (SELECT client_ip, request_time, count(*) AS requests FROM usable WHERE asnum IS NULL GROUP BY ALL)
ASOF LEFT JOIN sightings ON client_ip = seen_ip AND request_time >= seen
