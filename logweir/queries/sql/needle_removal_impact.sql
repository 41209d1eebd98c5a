-- uses: needle_hits, classified_lines
WITH hits AS (
    FROM needle_hits WHERE rule_set = 'current'
), remaining AS (
    SELECT uri, line_no, gone.marker, gone.side, gone.needle, list(kept.marker) AS markers
    FROM hits AS gone JOIN hits AS kept USING (uri, line_no)
    WHERE [gone.marker, gone.side, gone.needle] <> [kept.marker, kept.side, kept.needle]
    GROUP BY ALL
), relabelled AS (
    SELECT uri, line_no, marker, side, needle, arg_min(service, rule_no) AS other_service
    FROM remaining JOIN service_rules ON rule_set = 'current' AND list_has_all(markers, [family, coalesce(kind, family)])
    GROUP BY ALL
)
SELECT marker, side, needle, count(uri) AS hit_lines,
       count(*) FILTER (service <> coalesce(other_service, 'nomatch')) AS changed_lines,
       count(*) FILTER (service <> 'nomatch' AND other_service IS NULL) AS lost_lines
FROM (SELECT DISTINCT marker, side, needle FROM service_markers WHERE rule_set = 'current')
LEFT JOIN hits USING (marker, side, needle) LEFT JOIN classified_lines USING (uri, line_no)
LEFT JOIN relabelled USING (uri, line_no, marker, side, needle)
GROUP BY ALL
