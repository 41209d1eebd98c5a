-- uses: stored_requests
SELECT layout, edge_ip, date_start, n AS requests, sorted[(50 * n + 99) // 100] AS p50_ms,
       sorted[(95 * n + 99) // 100] AS p95_ms, sorted[(99 * n + 99) // 100] AS p99_ms, list_avg(sorted) AS mean_ms
FROM (SELECT layout, edge_ip, date_start, count(*) AS n, list_sort(list(latency)) AS sorted
      FROM stored_requests WHERE is_success AND edge IS NOT NULL AND latency IS NOT NULL GROUP BY ALL)
