-- uses: object_reads, appended_records
SELECT run_id, project || ':' || destination AS table_spec, started_at AS date_insert,
       count(*) AS appended_rows, count(DISTINCT uri) AS objects,
       min(request_time) AS first_request, max(request_time) AS last_request
FROM object_reads JOIN appended_records USING (uri)
WHERE rule_set = 'current'
GROUP BY ALL
