-- uses: routed_lines
SELECT uri, line_no, disposition AS reason, layout, service, destination, time_text, line
FROM routed_lines
WHERE rule_set = 'current' AND disposition NOT IN ('loaded', 'nomatch')
