-- uses: stored_requests
WITH filled AS (
    SELECT layout, time_bucket(INTERVAL 5 MINUTE, request_time) AS slot, sum(known_bytes) AS sent
    FROM stored_requests WHERE request_time IS NOT NULL GROUP BY ALL
), every_slot AS (
    SELECT DISTINCT layout, CAST(slot AS DATE) + to_minutes(5 * step) AS slot FROM filled, range(288) AS steps(step)
)
SELECT layout, CAST(date_trunc('month', slot) AS DATE) AS month_start, count(*) AS slots,
       list_sort(list(coalesce(sent, 0)))[(95 * count(*) + 99) // 100] * 8 / 3e8 AS p95_mbps,
       max(sent) * 8 / 3e8 AS peak_mbps, first(slot ORDER BY coalesce(sent, 0) DESC, slot) AS peak_slot,
       sum(sent) AS bytes
FROM every_slot LEFT JOIN filled USING (layout, slot)
GROUP BY ALL
