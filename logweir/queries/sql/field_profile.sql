-- uses: parsed_lines, typed_texts
SELECT layout, field_name, count(*) AS value_count,
       count(*) FILTER (text = '') AS empty_values, count(*) FILTER (text = '-') AS dash_values,
       count(as_int) AS integer_values, count(as_double) AS number_values,
       count(DISTINCT text) AS distinct_values, CAST(max(length(text)) AS INTEGER) AS max_length
FROM (SELECT layout, unnest(names) AS field_name, unnest(field_values) AS text FROM parsed_lines WHERE is_data)
LEFT JOIN typed_texts USING (text)
GROUP BY ALL
