WITH gaps AS (
    SELECT folder, lag(arrival) OVER (PARTITION BY folder ORDER BY arrival) AS gap_start, arrival AS gap_end,
           epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
    FROM (SELECT DISTINCT regexp_replace(uri, '[^/]*$', '') AS folder,
                          date_trunc('millisecond', arrived_at) AS arrival FROM log_objects)
)
SELECT *
FROM gaps JOIN (SELECT folder, list(gap_ms ORDER BY gap_ms NULLS LAST)[(count(gap_ms) + 1) // 2] AS usual_gap_ms
                FROM gaps GROUP BY folder) USING (folder)
WHERE gap_ms > 3 * usual_gap_ms
