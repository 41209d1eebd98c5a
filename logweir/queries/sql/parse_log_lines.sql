-- uses: parsed_lines
SELECT uri, line_no, layout, file_name, CAST(len(tokens) AS INTEGER) AS token_count, field_values
FROM parsed_lines
