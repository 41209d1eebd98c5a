-- uses: stored_requests
WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, request_time) AS slot FROM stored_requests WHERE request_time IS NOT NULL
), bad AS (
    SELECT layout, slot, slot - to_minutes(10 * row_number() OVER (PARTITION BY layout ORDER BY slot)) AS run
    FROM slotted GROUP BY layout, slot
    HAVING count(*) FILTER (is_server_error) >= greatest(3, count(*) / 5)
)
SELECT layout, min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTE AS ended_at, count(*) AS requests,
       count(*) FILTER (is_server_error) AS server_errors, count(DISTINCT client) FILTER (is_server_error) AS clients,
       count(DISTINCT edge) FILTER (is_server_error) AS edges
FROM slotted JOIN bad USING (layout, slot)
GROUP BY layout, run
