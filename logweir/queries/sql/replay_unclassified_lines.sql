-- uses: appended_records, classified_lines
SELECT destination, file_name, request_time, client_ip, request_host, request_path, http_status_code, total_bytes
FROM appended_records JOIN classified_lines USING (uri, line_no)
WHERE rule_set = 'draft' AND service = 'nomatch'
