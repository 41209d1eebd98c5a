-- uses: canonical_lines, route_requests
SELECT *, requests / sum(requests) OVER whole_day AS request_share,
       bytes / nullif(sum(bytes) OVER whole_day, 0) AS byte_share
FROM (SELECT layout, date_start, service, disposition, count(*) AS requests, sum(greatest(total_bytes, 0)) AS bytes
      FROM canonical_lines JOIN route_requests USING (uri, line_no, layout) GROUP BY ALL)
WINDOW whole_day AS (PARTITION BY layout, date_start)
QUALIFY disposition <> 'loaded'
