-- uses: canonical_lines
SELECT uri, line_no, date_start, request_time, client_ip, http_status_code, request_host,
       request_path, response_content_type, user_agent, total_bytes, turnaround_time, transfer_time,
       protocol_type, request_method, edge_ip, xmt, cmcd, crc, phr
FROM canonical_lines
WHERE layout = 'housecdn'
