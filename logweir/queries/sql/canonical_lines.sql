-- The canonical record of every line with a layout and a valid time.
-- uses: parsed_lines, line_readings, url_parts, typed_texts
WITH timed AS (
    SELECT uri, line_no, layout, file_name, f, request_time, url_host, url_path
    FROM parsed_lines JOIN line_readings USING (uri, line_no, layout)
    LEFT JOIN url_parts ON url = f['csUri']
    WHERE request_time IS NOT NULL
), texts AS (
    SELECT uri, line_no, f['stream_version'] AS stream_version, f['cp_code'] AS cpcode,
           f['request_id'] AS request_id, f['client_ip'] AS client_ip, f['http_status_code'] AS status,
           f['request_host'] AS request_host, f['request_path'] AS request_path,
           f['response_content-type'] AS response_content_type, f['user-agent_*'] AS user_agent,
           f['total_bytes'] AS sent, f['error_code'] AS error_code, f['turn_around_time'] AS turnaround,
           f['transfer_time'] AS transfer, f['dns_lookup_time'] AS dns_lookup_time,
           f['custom_field_*'] AS custom_field_unprocessed, f['cache_status'] AS cache_status,
           f['request_end_time'] AS request_end, f['asnum'] AS asnum, f['breadcrumbs'] AS breadcrumbs,
           f['protocol_type'] AS protocol_type, f['request_method'] AS request_method,
           f['cookie_*'] AS cookie, f['referer_*'] AS referer, f['edge_ip_*'] AS edge_ip
    FROM timed WHERE layout = 'akamai'
    UNION ALL BY NAME
    SELECT uri, line_no, f['xEdgeRequestId'] AS request_id, f['csIp'] AS client_ip, f['scStatus'] AS status,
           coalesce(nullif(f['xHostHeader'], ''), nullif(f['csHost'], '')) AS request_host,
           f['csUriStem'] AS request_path, f['scContentType'] AS response_content_type,
           f['csUserAgent'] AS user_agent, f['scBytes'] AS sent, f['csBytes'] AS received,
           f['xEdgeResultType'] AS error_code, f['timeTaken'] AS turnaround, f['timeToFirstByte'] AS transfer,
           coalesce(nullif(f['csProtocol'], ''), nullif(f['csProtocolVersion'], '')) AS protocol_type,
           f['csMethod'] AS request_method, f['csCookie'] AS cookie, f['csReferer'] AS referer,
           f['xEdgeLocation'] AS edge_ip
    FROM timed WHERE layout = 'cloudfront'
    UNION ALL BY NAME
    SELECT uri, line_no, f['csIp'] AS client_ip, f['scStatus'] AS status, f['xHostHeader'] AS request_host,
           f['csUriStem'] AS request_path, f['csUserAgent'] AS user_agent, f['scBytes'] AS sent,
           f['timeTaken'] AS turnaround, f['smart_card'] AS custom_field_unprocessed,
           f['csMethod'] AS request_method, f['csCookie'] AS cookie, f['csReferer'] AS referer,
           f['xEdgeLocation'] AS edge_ip
    FROM timed WHERE layout = 'cloudfront_legacy'
    UNION ALL BY NAME
    SELECT uri, line_no, f['csIp'] AS client_ip, f['scStatus'] AS status,
           if(regexp_full_match(f['requestedHost'], '-|\s*') AND url_host IS NOT NULL,
              url_host, f['requestedHost']) AS request_host,
           url_path AS request_path, f['csUserAgent'] AS user_agent, f['responseSize'] AS sent,
           f['csBytes'] AS received, f['requestTime'] AS turnaround, f['ttfb'] AS transfer,
           f['csProtocol'] AS protocol_type, f['httpMethod'] AS request_method, f['csReferer'] AS referer,
           f['edge_ip'] AS edge_ip, f['xmt'] AS xmt, f['cmcd'] AS cmcd, f['phr'] AS phr
    FROM timed WHERE layout = 'raiway'
    UNION ALL BY NAME
    SELECT uri, line_no, f['csIp'] AS client_ip, f['pssc'] AS status, f['requestedHost'] AS request_host,
           url_path AS request_path, f['psct'] AS response_content_type, f['csUserAgent'] AS user_agent,
           f['responseSize'] AS sent, f['csBytes'] AS received, f['requestTime'] AS turnaround,
           f['ttfb'] AS transfer, f['csProtocol'] AS protocol_type, f['httpMethod'] AS request_method,
           f['hii'] AS edge_ip, f['xmt'] AS xmt, f['cmcd'] AS cmcd, f['crc'] AS crc, f['phr'] AS phr
    FROM timed WHERE layout = 'housecdn'
)
SELECT uri, line_no, layout,
       (SELECT as_int FROM typed_texts WHERE text = t.stream_version) AS stream_version,
       (SELECT as_int FROM typed_texts WHERE text = t.cpcode) AS cpcode,
       request_id, CAST(request_time AS DATE) AS date_start, request_time, client_ip,
       (SELECT as_int FROM typed_texts WHERE text = status) AS http_status_code,
       request_host, request_path, response_content_type, user_agent,
       coalesce((SELECT as_double FROM typed_texts WHERE text = sent),
                (SELECT as_double FROM typed_texts WHERE text = received)) AS total_bytes,
       error_code,
       (SELECT as_float FROM typed_texts WHERE text = turnaround) AS turnaround_time,
       (SELECT as_float FROM typed_texts WHERE text = transfer) AS transfer_time,
       dns_lookup_time, custom_field_unprocessed,
       (SELECT as_int FROM typed_texts WHERE text = t.cache_status) AS cache_status,
       (SELECT as_float FROM typed_texts WHERE text = request_end) AS request_end_time,
       (SELECT as_int FROM typed_texts WHERE text = t.asnum) AS asnum,
       breadcrumbs, protocol_type, request_method, cookie, referer, edge_ip, xmt, cmcd, crc, phr,
       file_name, TIMESTAMP '2025-04-02 06:00:00' AS date_insert
FROM texts AS t JOIN timed USING (uri, line_no)
