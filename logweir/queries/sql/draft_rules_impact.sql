-- uses: classified_lines
SELECT layout, c.service AS current_service, draft_service, count(*) AS line_count,
       count(DISTINCT host) AS hosts, min(path) AS example_path,
       CASE WHEN c.service = draft_service THEN 'same'
            WHEN was.service IS NULL AND will.service IS NOT NULL THEN 'gained'
            WHEN was.service IS NOT NULL AND will.service IS NULL THEN 'lost'
            WHEN was.service IS NOT NULL THEN 'moved' ELSE 'relabelled' END AS effect
FROM classified_lines AS c
LEFT JOIN service_routes AS was ON was.service = c.service
LEFT JOIN service_routes AS will ON will.service = draft_service
GROUP BY ALL
