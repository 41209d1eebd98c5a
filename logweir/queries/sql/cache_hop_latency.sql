WITH trails AS (
    SELECT date_start,
           regexp_extract_all(regexp_replace(regexp_replace(breadcrumbs, '%5B', '[', 'gi'), '%5D', ']', 'gi'),
                              '\[([^\[\]]*)\]', 1) AS trail
    FROM loaded_requests
), items AS (
    SELECT date_start, hop_no,
           [[item[3:] FOR item IN string_split(hop, ',') IF starts_with(item, name)][1]
            FOR name IN ['c=', 'a=', 'l=']] AS found,
           TRY_CAST(regexp_extract(found[3], '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*$', 1) AS INTEGER) AS ms
    FROM (SELECT date_start, CAST(generate_subscripts(trail, 1) AS INTEGER) AS hop_no, unnest(trail) AS hop FROM trails)
)
SELECT date_start, hop_no, coalesce(nullif(found[1], ''), 'unknown') AS component, count(*) AS hops,
       count(DISTINCT nullif(found[2], '')) AS addresses, count(*) FILTER (ms >= 0) AS timed_hops,
       avg(ms) FILTER (ms >= 0) AS mean_ms, max(ms) FILTER (ms >= 0) AS max_ms
FROM items
GROUP BY ALL
