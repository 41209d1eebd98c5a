-- uses: stored_requests
SELECT table_name, date_start,
       CAST(row_number() OVER (PARTITION BY table_name, date_start ORDER BY clients DESC, requests DESC, asset)
            AS INTEGER) AS place,
       asset, clients, requests, bytes
FROM (SELECT table_name, date_start,
             regexp_replace(lower(request_path), '(?s)(/manifest|/audio-|/video-).*', '') AS asset,
             count(DISTINCT client) AS clients, count(*) AS requests, sum(known_bytes) AS bytes
      FROM stored_requests WHERE is_success AND request_path NOT IN ('', '-') GROUP BY ALL)
QUALIFY place <= 10
