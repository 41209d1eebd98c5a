-- uses: object_layouts, line_readings, typed_texts
WITH fields AS (
    SELECT uri, line_no, request_time, map(names, [coalesce(words[place + 1], '') FOR place IN places]) AS f
    FROM trimmed_lines JOIN line_readings USING (uri, line_no) JOIN layout_shapes USING (layout)
    WHERE layout = 'akamai_old' AND request_time IS NOT NULL
      AND uri IN (SELECT uri FROM object_layouts WHERE layout = 'akamai')
)
SELECT uri, line_no,
       (SELECT as_int FROM typed_texts WHERE text = f['stream_version']) AS stream_version,
       (SELECT as_int FROM typed_texts WHERE text = coalesce(f['cpcode'], f['cp_code'])) AS cpcode,
       f['request_id'] AS request_id, CAST(request_time AS DATE) AS date_start, request_time, f['client_ip'] AS client_ip,
       (SELECT as_int FROM typed_texts WHERE text = f['http_status_code']) AS http_status_code,
       f['request_host'] AS request_host, f['request_path'] AS request_path,
       coalesce(f['response_content_type'], f['response_content-type']) AS response_content_type,
       coalesce(f['user_agent'], f['user-agent_*']) AS user_agent,
       (SELECT as_double FROM typed_texts WHERE text = f['total_bytes']) AS total_bytes,
       f['error_code'] AS error_code,
       (SELECT as_float FROM typed_texts WHERE text = coalesce(f['turnaround_time'], f['turn_around_time'])) AS turnaround_time,
       (SELECT as_float FROM typed_texts WHERE text = f['transfer_time']) AS transfer_time,
       f['dns_lookup_time'] AS dns_lookup_time, f['custom_field_*'] AS custom_field_unprocessed,
       (SELECT as_int FROM typed_texts WHERE text = f['cache_status']) AS cache_status,
       (SELECT as_float FROM typed_texts WHERE text = f['request_end_time']) AS request_end_time,
       (SELECT as_int FROM typed_texts WHERE text = f['asnum']) AS asnum,
       f['breadcrumbs'] AS breadcrumbs, f['protocol_type'] AS protocol_type, f['request_method'] AS request_method,
       f['cookie_*'] AS cookie, f['referer_*'] AS referer, f['edge_ip_*'] AS edge_ip
FROM fields
