-- Each parsed line with its service under the current and the draft rules.
-- uses: hosts_and_paths, rule_matches
SELECT uri, line_no, layout, is_data, host, path,
       coalesce(arg_min(service, rule_no) FILTER (rule_set = 'current'), 'nomatch') AS service,
       coalesce(arg_min(service, rule_no) FILTER (rule_set = 'draft'), 'nomatch') AS draft_service
FROM hosts_and_paths LEFT JOIN rule_matches USING (uri, line_no)
GROUP BY ALL
