-- uses: stored_requests
WITH shares AS (
    SELECT table_name, date_start, layout, count(*) AS requests,
           count(*) / sum(count(*)) OVER whole_day AS request_share,
           sum(known_bytes) / nullif(sum(sum(known_bytes)) OVER whole_day, 0) AS byte_share
    FROM stored_requests GROUP BY table_name, date_start, layout
    WINDOW whole_day AS (PARTITION BY table_name, date_start)
)
SELECT *, (SELECT max(if(earlier.layout = shares.layout, earlier.request_share, 0)) FROM shares AS earlier
           WHERE earlier.table_name = shares.table_name AND earlier.date_start = shares.date_start - 1) AS previous_share
FROM shares
