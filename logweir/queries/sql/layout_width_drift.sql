-- uses: parsed_lines
SELECT uri, layout, count(*) AS data_lines, width AS expected_width,
       first(found ORDER BY alike DESC, found) AS usual_width,
       count(*) FILTER (found < width) AS short_lines, count(*) FILTER (found > width) AS long_lines,
       usual_width <> width AS drifted, min(line_no) FILTER (found <> width) AS first_odd_line_no
FROM (SELECT uri, line_no, layout, width, CAST(len(tokens) AS INTEGER) AS found,
             count(*) OVER (PARTITION BY uri, len(tokens)) AS alike
      FROM parsed_lines WHERE is_data)
GROUP BY uri, layout, width
