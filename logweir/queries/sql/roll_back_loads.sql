-- uses: stored_requests
WITH marked AS (
    SELECT *, date_insert >= '2025-03-24 20:00:00' AND date_insert < '2025-03-25 22:00:00' AS is_faulty
    FROM stored_requests
)
SELECT destination, file_name, count(*) FILTER (is_faulty) AS removed_rows,
       min(date_start) FILTER (is_faulty) AS first_day, max(date_start) FILTER (is_faulty) AS last_day,
       count(*) FILTER (NOT is_faulty) AS kept_rows,
       file_name NOT IN (SELECT file_name FROM marked WHERE NOT is_faulty) AS file_gone
FROM marked
GROUP BY destination, file_name
HAVING removed_rows > 0
