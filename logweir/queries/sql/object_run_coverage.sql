-- uses: object_reads
SELECT uri, count(run_id) AS times_read, count(DISTINCT run_id) AS run_count,
       ['never', 'once', 'repeated'][least(times_read, 2) + 1] AS coverage,
       first(run_id ORDER BY started_at, run_id) AS first_run_id,
       size_bytes * greatest(times_read - 1, 0) AS wasted_bytes
FROM log_objects LEFT JOIN object_reads USING (uri)
GROUP BY uri, size_bytes
