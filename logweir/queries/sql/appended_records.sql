-- The rows that a load stores under each rule set, null where the table lacks a column.
-- uses: routed_lines, canonical_lines
SELECT uri, line_no, layout, rule_set, destination,
       if('stream_version' IN column_names, stream_version, NULL) AS stream_version,
       if('cpcode' IN column_names, cpcode, NULL) AS cpcode,
       if('request_id' IN column_names, request_id, NULL) AS request_id,
       date_start,
       request_time,
       if('client_ip' IN column_names, client_ip, NULL) AS client_ip,
       if('http_status_code' IN column_names, http_status_code, NULL) AS http_status_code,
       if('request_host' IN column_names, request_host, NULL) AS request_host,
       if('request_path' IN column_names, request_path, NULL) AS request_path,
       if('response_content_type' IN column_names, response_content_type, NULL) AS response_content_type,
       if('user_agent' IN column_names, user_agent, NULL) AS user_agent,
       if('total_bytes' IN column_names, total_bytes, NULL) AS total_bytes,
       if('error_code' IN column_names, error_code, NULL) AS error_code,
       if('turnaround_time' IN column_names, turnaround_time, NULL) AS turnaround_time,
       if('transfer_time' IN column_names, transfer_time, NULL) AS transfer_time,
       if('dns_lookup_time' IN column_names, dns_lookup_time, NULL) AS dns_lookup_time,
       if('custom_field_unprocessed' IN column_names, custom_field_unprocessed, NULL) AS custom_field_unprocessed,
       if('cache_status' IN column_names, cache_status, NULL) AS cache_status,
       if('request_end_time' IN column_names, request_end_time, NULL) AS request_end_time,
       if('asnum' IN column_names, asnum, NULL) AS asnum,
       if('breadcrumbs' IN column_names, breadcrumbs, NULL) AS breadcrumbs,
       if('protocol_type' IN column_names, protocol_type, NULL) AS protocol_type,
       if('request_method' IN column_names, request_method, NULL) AS request_method,
       if('cookie' IN column_names, cookie, NULL) AS cookie,
       if('referer' IN column_names, referer, NULL) AS referer,
       if('edge_ip' IN column_names, edge_ip, NULL) AS edge_ip,
       if('xmt' IN column_names, xmt, NULL) AS xmt,
       if('cmcd' IN column_names, cmcd, NULL) AS cmcd,
       if('crc' IN column_names, crc, NULL) AS crc,
       if('phr' IN column_names, phr, NULL) AS phr,
       file_name,
       date_insert
FROM routed_lines JOIN canonical_lines USING (uri, line_no, layout)
WHERE disposition = 'loaded'
