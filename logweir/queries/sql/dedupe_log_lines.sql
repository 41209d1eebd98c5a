-- uses: parsed_lines
SELECT first(uri ORDER BY arrived_at NULLS LAST, uri, line_no) AS uri,
       first(line_no ORDER BY arrived_at NULLS LAST, uri, line_no) AS line_no,
       layout, count(*) AS copies, count(DISTINCT uri) AS objects
FROM parsed_lines LEFT JOIN log_objects USING (uri)
WHERE is_data
GROUP BY layout, text
