-- uses: canonical_lines
SELECT uri, line_no, request_id, date_start, request_time, client_ip, http_status_code,
       request_host, request_path, response_content_type, user_agent, total_bytes, error_code,
       turnaround_time, transfer_time, protocol_type, request_method, cookie, referer, edge_ip
FROM canonical_lines
WHERE layout = 'cloudfront'
