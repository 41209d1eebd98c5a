-- uses: canonical_lines
SELECT uri, line_no, stream_version, cpcode, request_id, date_start, request_time, client_ip,
       http_status_code, request_host, request_path, response_content_type, user_agent, total_bytes,
       error_code, turnaround_time, transfer_time, dns_lookup_time, custom_field_unprocessed,
       cache_status, request_end_time, asnum, breadcrumbs, protocol_type, request_method, cookie,
       referer, edge_ip
FROM canonical_lines
WHERE layout = 'akamai'
