-- uses: object_run_coverage
WITH missed AS (
    SELECT uri, arrived_at, greatest(size_bytes, 0) AS planned_bytes,
           NOT regexp_matches(uri, '^$|[,*?]|^[\x00-\x20]|[\x00-\x20]$') AS can_be_listed
    FROM object_run_coverage JOIN log_objects USING (uri)
    WHERE coverage = 'never'
), queued AS (
    SELECT uri, row_number() OVER queue AS place, (sum(planned_bytes) OVER queue - planned_bytes) // 50000 AS budgets
    FROM missed WHERE can_be_listed
    WINDOW queue AS (ORDER BY arrived_at, uri)
)
SELECT uri, planned_bytes, place, launch_no
FROM missed LEFT JOIN (SELECT *, dense_rank() OVER (ORDER BY budgets) AS launch_no FROM queued) USING (uri)
