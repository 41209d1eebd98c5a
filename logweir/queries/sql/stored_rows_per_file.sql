-- What ingest_gzip_objects returns if gzip_objects holds exactly the objects of log_lines.
-- uses: appended_records
SELECT destination, file_name, count(*) AS stored_rows, sum(greatest(total_bytes, 0)) AS bytes,
       min(request_time) AS first_request, max(request_time) AS last_request
FROM appended_records
WHERE rule_set = 'current'
GROUP BY ALL
