-- uses: line_readings, object_layouts
WITH fits AS (
    SELECT uri, layout, split_on, count(*) AS data_lines,
           count(request_time) FILTER (token_count = width) AS fitting
    FROM line_readings WHERE is_data GROUP BY ALL
), best AS (
    SELECT uri, fitting AS fitting_lines, layout AS content_layout
    FROM fits WHERE 2 * fitting > data_lines
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY split_on, fitting DESC, layout) = 1
)
SELECT uri, data_lines, fitting_lines, content_layout, layout AS name_layout,
       coalesce(content_layout <> coalesce(layout, ''), false) AS misnamed
FROM (SELECT DISTINCT uri, data_lines FROM fits) JOIN object_layouts USING (uri) LEFT JOIN best USING (uri)
