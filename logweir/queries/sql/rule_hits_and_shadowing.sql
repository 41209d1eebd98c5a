-- uses: rule_matches
WITH contests AS (
    SELECT rule_no, min(rule_no) OVER (PARTITION BY uri, line_no, rule_set) AS winner FROM rule_matches
), shadows AS (
    SELECT DISTINCT ON (rule_no) rule_no, winner AS shadow_rule_no, count(*) AS taken
    FROM contests WHERE winner <> rule_no GROUP BY rule_no, winner ORDER BY rule_no, taken DESC, winner
)
SELECT rule_no, rule_set, service, count(winner) AS matched_lines, count(*) FILTER (winner = rule_no) AS won_lines,
       shadow_rule_no, coalesce(taken, 0) AS shadow_lines
FROM service_rules LEFT JOIN contests USING (rule_no) LEFT JOIN shadows USING (rule_no)
GROUP BY ALL
