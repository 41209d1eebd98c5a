-- uses: canonical_lines
SELECT layout, date_start, len(lags) AS line_count,
       lags[(len(lags) + 1) // 2] AS median_lag_ms, lags[(95 * len(lags) + 99) // 100] AS p95_lag_ms,
       lags[-1] AS max_lag_ms, len([ms FOR ms IN lags IF ms > 3600000]) AS late_lines
FROM (SELECT layout, date_start,
             list_sort(list(epoch_ms(date_trunc('millisecond', arrived_at)) - epoch_ms(request_time))) AS lags
      FROM canonical_lines JOIN log_objects USING (uri) GROUP BY ALL)
