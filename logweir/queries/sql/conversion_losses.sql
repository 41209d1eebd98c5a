-- uses: canonical_lines, parsed_lines
WITH sources(column_name, fields) AS (
    VALUES ('stream_version', ['stream_version']), ('cpcode', ['cp_code']),
           ('http_status_code', ['http_status_code', 'scStatus', 'pssc']),
           ('total_bytes', ['total_bytes', 'scBytes', 'responseSize']),
           ('turnaround_time', ['turn_around_time', 'timeTaken', 'requestTime']),
           ('transfer_time', ['transfer_time', 'timeToFirstByte', 'ttfb']),
           ('cache_status', ['cache_status']), ('request_end_time', ['request_end_time']),
           ('asnum', ['asnum'])
), records AS (
    SELECT layout, f, to_json(c) AS record
    FROM canonical_lines AS c JOIN parsed_lines USING (uri, line_no, layout)
), texts AS (
    SELECT layout, column_name, f[field] AS text,
           json_extract_string(record, column_name) IS NULL AS is_lost, count(*) AS n
    FROM records, (SELECT column_name, unnest(fields) AS field FROM sources)
    WHERE f[field] NOT IN ('', '-') AND (column_name <> 'cache_status' OR layout = 'akamai')
    GROUP BY ALL
)
SELECT layout, column_name, CAST(sum(n) AS BIGINT) AS logged_values,
       CAST(sum(if(is_lost, n, 0)) AS BIGINT) AS lost_values,
       first(text ORDER BY n DESC, text) FILTER (is_lost) AS commonest_lost_text
FROM texts
GROUP BY ALL
