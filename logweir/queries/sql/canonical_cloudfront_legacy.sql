-- uses: canonical_lines
SELECT uri, line_no, date_start, request_time, client_ip, http_status_code, request_host,
       request_path, user_agent, total_bytes, turnaround_time, custom_field_unprocessed,
       request_method, cookie, referer, edge_ip
FROM canonical_lines
WHERE layout = 'cloudfront_legacy'
