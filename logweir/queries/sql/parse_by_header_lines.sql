-- uses: parsed_lines
WITH headers AS (
    SELECT uri, line_no, tokens[2:] AS declared FROM parsed_lines WHERE tokens[1] = '#Fields:'
), picked AS (
    SELECT p.uri, p.line_no, h.line_no AS header_line_no, coalesce(declared <> names, false) AS header_differs,
           [coalesce(if(declared IS NULL, f[name], tokens[list_position(declared, name)]), '')
            FOR name IN ['xHostHeader', 'csUriStem', 'scStatus']] AS found
    FROM parsed_lines AS p ASOF LEFT JOIN headers AS h ON p.uri = h.uri AND p.line_no > h.line_no
    WHERE layout = 'cloudfront' AND is_data
)
SELECT * EXCLUDE (found), found[1] AS request_host, found[2] AS request_path,
       TRY_CAST(regexp_extract(found[3], '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*$', 1) AS INTEGER) AS http_status_code
FROM picked
