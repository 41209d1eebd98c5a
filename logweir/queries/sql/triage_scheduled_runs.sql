-- uses: object_reads, route_requests, object_layouts
WITH unloaded AS (
    SELECT run_id, file_name, disposition,
           disposition = 'nomatch' AND coalesce(regexp_matches(txt_output_prefix, '[^\x00-\x20]'), false) AS is_exported,
           regexp_replace(txt_output_prefix, '/$', '') || '/' || r.layout || strftime(o.started_at, '/%Y%m%d-%H%M%S') AS folder
    FROM object_reads AS o JOIN ingest_runs USING (run_id)
    JOIN route_requests AS r USING (uri) JOIN object_layouts USING (uri)
    WHERE disposition <> 'loaded'
)
SELECT run_id, if(is_exported, 'unclassified', 'quarantine') AS sink, if(is_exported, folder, disposition) AS target,
       count(*) AS row_count, count(DISTINCT file_name) AS files
FROM unloaded
GROUP BY ALL
