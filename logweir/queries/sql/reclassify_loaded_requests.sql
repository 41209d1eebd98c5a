-- uses: stored_requests
WITH requests AS (
    SELECT layout, destination AS old_destination,
           lower(coalesce(request_host, '')) AS host, lower(coalesce(request_path, '')) AS path
    FROM stored_requests
), marked AS (
    SELECT host, path, list(marker) AS markers
    FROM (SELECT DISTINCT host, path FROM requests)
    JOIN service_markers ON rule_set = 'draft' AND contains(if(side = 'host', host, path), needle)
    GROUP BY ALL
), labelled AS (
    SELECT host, path, arg_min(service, rule_no) AS service
    FROM marked JOIN service_rules ON rule_set = 'draft' AND list_has_all(markers, [family, coalesce(kind, family)])
    GROUP BY ALL
)
SELECT old_destination, coalesce(destination, old_destination) AS new_destination,
       CASE WHEN destination IS NULL THEN 'unresolved' WHEN destination = old_destination THEN 'confirmed'
            ELSE 'moved' END AS outcome,
       count(*) AS row_count
FROM requests LEFT JOIN labelled USING (host, path) LEFT JOIN service_routes USING (service)
LEFT JOIN target_tables ON destination = 'it_' || layout || '_' || service_group || '_logs.' || replace(service, '-', '_')
GROUP BY ALL
