-- The lines that have a layout, with their fields as a list and as the map f.
-- uses: trimmed_lines, layout_shapes, object_layouts
SELECT uri, line_no, line, text, is_data, layout, file_name, names, width,
       if(split_on = 'tab', cells, words) AS tokens,
       [coalesce(if(split_on = 'tab', cells, words)[place + 1], '') FOR place IN places] AS field_values,
       map(names, field_values) AS f
FROM trimmed_lines JOIN object_layouts USING (uri) JOIN layout_shapes USING (layout)
