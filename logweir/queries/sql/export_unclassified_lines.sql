-- uses: parsed_lines, classified_lines
SELECT layout, layout || '/20250402-060000' AS folder, file_name, field_values
FROM parsed_lines JOIN classified_lines USING (uri, line_no, layout)
WHERE service = 'nomatch'
