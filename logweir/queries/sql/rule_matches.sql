-- One row per line and rule that matches it, in any rule set.
-- uses: needle_hits
SELECT uri, line_no, rule_set, rule_no, family, kind, service
FROM (SELECT uri, line_no, rule_set, list(marker) AS markers FROM needle_hits GROUP BY ALL)
JOIN service_rules USING (rule_set)
WHERE list_contains(markers, family) AND (kind IS NULL OR list_contains(markers, kind))
