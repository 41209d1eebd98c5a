-- The lower-cased host and path that the rules see in each parsed line.
-- uses: parsed_lines, url_parts
SELECT uri, line_no, layout, is_data,
       lower(coalesce(CASE WHEN layout = 'akamai' THEN f['request_host']
                           WHEN layout LIKE 'cloudfront%' THEN f['xHostHeader']
                           WHEN f['requestedHost'] NOT IN ('', '-') THEN f['requestedHost']
                           ELSE url_host END, '')) AS host,
       lower(coalesce(CASE WHEN layout = 'akamai' THEN f['request_path']
                           WHEN layout LIKE 'cloudfront%' THEN f['csUriStem']
                           ELSE f['csUri'] END, '')) AS path
FROM parsed_lines LEFT JOIN url_parts ON url = f['csUri']
