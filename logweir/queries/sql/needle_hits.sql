-- One row per line and distinct needle that it holds.
-- uses: hosts_and_paths
SELECT uri, line_no, rule_set, marker, side, needle
FROM hosts_and_paths
JOIN (SELECT DISTINCT * FROM service_markers) ON contains(if(side = 'host', host, path), needle)
