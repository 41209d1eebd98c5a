-- uses: appended_records
SELECT layout, request_id, date_start,
       CASE count(uri) OVER request WHEN 0 THEN 'kept' WHEN count(*) OVER request THEN 'inserted'
            ELSE 'updated' END AS action,
       total_bytes, file_name, date_insert
FROM (FROM appended_records WHERE rule_set = 'current' UNION ALL BY NAME FROM loaded_requests)
WHERE layout IN ('akamai', 'cloudfront') AND request_id NOT IN ('', '-')
WINDOW request AS (PARTITION BY layout, request_id, date_start)
QUALIFY row_number() OVER (request ORDER BY uri DESC NULLS LAST, line_no DESC, date_insert DESC,
                                            total_bytes DESC NULLS LAST, file_name DESC) = 1
