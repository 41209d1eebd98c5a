-- uses: parsed_lines, line_readings, typed_texts, canonical_akamai
WITH older_objects AS (
    SELECT uri
    FROM parsed_lines AS p, layout_shapes AS older
    WHERE p.layout = 'akamai' AND older.layout = 'akamai_old' AND is_data
    GROUP BY uri
    HAVING count(*) FILTER (len(tokens) = older.width) > count(*) FILTER (len(tokens) = p.width)
), older_lines AS (
    SELECT uri, line_no, request_time, map(names, [coalesce(words[place + 1], '') FOR place IN places]) AS f
    FROM older_objects JOIN trimmed_lines USING (uri) JOIN line_readings USING (uri, line_no)
    JOIN layout_shapes USING (layout)
    WHERE layout = 'akamai_old' AND request_time IS NOT NULL
)
SELECT uri, line_no, 'akamai' AS layout_version, * EXCLUDE (uri, line_no)
FROM canonical_akamai WHERE uri NOT IN (FROM older_objects)
UNION ALL
SELECT uri, line_no, 'akamai_old',
       (SELECT as_int FROM typed_texts WHERE text = f['stream_version']),
       (SELECT as_int FROM typed_texts WHERE text = f['cpcode']),
       f['request_id'], CAST(request_time AS DATE), request_time, f['client_ip'],
       (SELECT as_int FROM typed_texts WHERE text = f['http_status_code']),
       f['request_host'], f['request_path'], f['response_content_type'], f['user_agent'],
       (SELECT as_double FROM typed_texts WHERE text = f['total_bytes']),
       f['error_code'],
       (SELECT as_float FROM typed_texts WHERE text = f['turnaround_time']),
       (SELECT as_float FROM typed_texts WHERE text = f['transfer_time']),
       f['dns_lookup_time'], f['custom_field_unprocessed'],
       (SELECT as_int FROM typed_texts WHERE text = f['cache_status']),
       (SELECT as_float FROM typed_texts WHERE text = f['request_end_time']),
       (SELECT as_int FROM typed_texts WHERE text = f['asnum']),
       f['breadcrumbs'], f['protocol_type'], f['request_method'], f['cookie'], f['referer'], f['edge_ip']
FROM older_lines
