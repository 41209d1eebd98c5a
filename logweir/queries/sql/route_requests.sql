-- uses: routed_lines
SELECT uri, line_no, layout, service, destination, disposition FROM routed_lines WHERE rule_set = 'current'
