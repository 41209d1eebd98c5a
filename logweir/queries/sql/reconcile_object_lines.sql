-- uses: object_layouts, route_requests
SELECT uri, size_bytes IS NOT NULL AS listed, object_layouts.layout, count(line_no) AS line_count,
       count(*) FILTER (disposition = 'unknown_layout') AS unknown_layout,
       count(*) FILTER (disposition = 'nomatch') AS nomatch,
       count(*) FILTER (disposition = 'unrouted') AS unrouted,
       count(*) FILTER (disposition = 'no_timestamp') AS no_timestamp,
       count(*) FILTER (disposition = 'bad_time') AS bad_time,
       count(*) FILTER (disposition = 'no_table') AS no_table,
       count(*) FILTER (disposition = 'loaded') AS loaded
FROM object_layouts LEFT JOIN log_objects USING (uri) LEFT JOIN route_requests USING (uri)
GROUP BY ALL
