-- uses: viewing_sessions
WITH active AS (
    SELECT table_name, session_start, session_end + INTERVAL 60 SECOND AS ceases_at,
           unnest(range(CAST(CAST(session_start AS DATE) AS TIMESTAMP), session_end + INTERVAL 60 SECOND,
                        INTERVAL 1 DAY)) AS midnight
    FROM viewing_sessions
), levels AS (
    SELECT table_name, midnight, instant, count(*) AS sessions,
           count(*) FILTER (session_start <= instant AND instant < ceases_at) AS running
    FROM (SELECT DISTINCT table_name, midnight, greatest(session_start, midnight) AS instant FROM active)
    JOIN active USING (table_name, midnight)
    GROUP BY ALL
)
SELECT table_name, CAST(midnight AS DATE) AS activity_date, max(sessions) AS active_sessions,
       max(running) AS peak_sessions, first(instant ORDER BY running DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
