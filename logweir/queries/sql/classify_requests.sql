-- uses: classified_lines, needle_hits
SELECT uri, line_no, layout, host, path, coalesce(markers, []) AS markers, service
FROM classified_lines
LEFT JOIN (SELECT uri, line_no, list_sort(list(DISTINCT marker)) AS markers
           FROM needle_hits WHERE rule_set = 'current' GROUP BY ALL) USING (uri, line_no)
