-- uses: trimmed_lines, layout_shapes
WITH parsed AS (
    SELECT uri, line_no,
           [regexp_replace(regexp_replace(coalesce(words[place + 1], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                           '(?s)^"(.*)"$', '\1') FOR place IN places] AS field_values,
           map(names, field_values) AS f
    FROM trimmed_lines, layout_shapes
    WHERE layout = 'akamai_old' AND is_data AND contains(lower(uri), 'akamai')
), marked AS (
    SELECT uri, line_no, list(marker) AS markers
    FROM parsed JOIN service_markers ON rule_set = 'current' AND contains(lower(f['request_' || side]), needle)
    GROUP BY ALL
), labelled AS (
    SELECT uri, line_no, arg_min(service, rule_no) AS service
    FROM marked JOIN service_rules ON rule_set = 'current' AND list_has_all(markers, [family, coalesce(kind, family)])
    GROUP BY ALL
)
SELECT uri, line_no, coalesce(service, 'nomatch') AS service, field_values
FROM parsed LEFT JOIN labelled USING (uri, line_no)
