-- Each line's destination and disposition, once per rule set.
-- uses: classified_lines, line_readings
WITH labelled AS (
    SELECT uri, line_no, line, layout,
           unnest(['current', 'draft']) AS rule_set, unnest([service, draft_service]) AS service
    FROM log_lines LEFT JOIN classified_lines USING (uri, line_no)
), addressed AS (
    SELECT *, 'it_' || layout || '_' || service_group || '_logs.' || replace(service, '-', '_') AS destination
    FROM labelled LEFT JOIN service_routes USING (service)
)
SELECT uri, line_no, line, layout, rule_set, service, destination, time_text, column_names,
       CASE WHEN layout IS NULL THEN 'unknown_layout'
            WHEN service = 'nomatch' THEN 'nomatch'
            WHEN destination IS NULL THEN 'unrouted'
            WHEN layout IN ('raiway', 'housecdn') AND time_text = ''
                 OR layout = 'raiway' AND time_text = '-' THEN 'no_timestamp'
            WHEN request_time IS NULL THEN 'bad_time'
            WHEN column_names IS NULL THEN 'no_table'
            ELSE 'loaded' END AS disposition
FROM addressed LEFT JOIN line_readings USING (uri, line_no, layout) LEFT JOIN target_tables USING (destination)
