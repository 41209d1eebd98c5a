-- uses: expand_input_lists, object_reads, route_requests
WITH inputs AS (
    SELECT run_id, bool_or(status = 'not_found') AS failed, count(*) AS entries,
           string_agg(entry, ',' ORDER BY entry_no) AS listed
    FROM (SELECT DISTINCT run_id, entry_no, entry, status FROM expand_input_lists)
    GROUP BY ALL
)
SELECT run_id, if(failed, 'failed', 'ok') AS status, coalesce(entries, 0) AS input_files_count,
       coalesce(listed, '') AS input_files,
       count(*) FILTER (disposition <> 'unknown_layout') AS parsed_rows,
       count(*) FILTER (disposition IN ('bad_time', 'no_table')) AS failed_rows,
       count(*) FILTER (disposition = 'nomatch') AS nomatch_rows,
       count(*) FILTER (disposition = 'loaded') AS loaded_rows
FROM ingest_runs LEFT JOIN inputs USING (run_id)
LEFT JOIN object_reads USING (run_id) LEFT JOIN route_requests USING (uri)
GROUP BY ALL
