-- uses: route_requests, object_layouts
SELECT uri, file_name,
       CASE WHEN file_name IN (SELECT file_name FROM loaded_requests) THEN 'already_loaded'
            WHEN uri > min(uri) OVER (PARTITION BY file_name) THEN 'same_name' ELSE 'new' END AS action,
       if(file_name IN (SELECT file_name FROM loaded_requests) OR uri > min(uri) OVER (PARTITION BY file_name),
          0, loadable) AS appended_rows
FROM (SELECT uri, count(*) FILTER (disposition = 'loaded') AS loadable FROM route_requests GROUP BY uri)
JOIN object_layouts USING (uri)
