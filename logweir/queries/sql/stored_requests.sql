-- The stored requests with the terms that the reports share.
SELECT *,
       dataset || '.' || table_name AS destination,
       if(client_ip IN ('', '-'), NULL, client_ip) AS client,
       if(edge_ip IN ('', '-'), NULL, edge_ip) AS edge,
       greatest(total_bytes, 0) AS known_bytes,
       if(turnaround_time >= 0,
          CAST(turnaround_time AS DOUBLE) * if(layout IN ('akamai', 'housecdn'), 1, 1000), NULL) AS latency,
       coalesce(http_status_code BETWEEN 200 AND 299, false) AS is_success,
       coalesce(http_status_code BETWEEN 400 AND 599, false) AS is_error,
       coalesce(http_status_code BETWEEN 500 AND 599, false) AS is_server_error
FROM loaded_requests
