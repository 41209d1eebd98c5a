-- uses: canonical_lines, classified_lines, parsed_lines
WITH judged AS (
    SELECT layout, service, greatest(total_bytes, 0) AS sent,
           upper(f[CASE layout WHEN 'cloudfront' THEN 'xEdgeResultType' WHEN 'housecdn' THEN 'crc'
                   ELSE 'cache_status' END]) AS word,
           CASE WHEN regexp_matches(word, 'HIT|^[\x00-\x20]*1[\x00-\x20]*$') THEN 1
                WHEN regexp_matches(word, 'MISS|^[\x00-\x20]*0[\x00-\x20]*$') THEN 0 END AS hit
    FROM canonical_lines JOIN classified_lines USING (uri, line_no, layout) JOIN parsed_lines USING (uri, line_no, layout)
)
SELECT layout, service, count(*) FILTER (hit = 1) AS hits, count(*) FILTER (hit = 0) AS misses,
       count(*) - count(hit) AS undecided, avg(hit) AS hit_rate,
       sum(hit * sent) / nullif(sum(sent) FILTER (hit IS NOT NULL), 0) AS byte_hit_rate
FROM judged
GROUP BY ALL
