WITH decoded AS (
    SELECT request_time,
           replace(regexp_replace(regexp_replace(cmcd, '%3D', '=', 'gi'), '%2C', ',', 'gi'), '%22', '"') AS sent
    FROM loaded_requests WHERE request_time IS NOT NULL
), items AS (
    SELECT request_time,
           [[item FOR item IN regexp_extract_all(sent, '(?:[^,"]|"[^"]*")+') IF split_part(item, '=', 1) = name][1]
            FOR name IN ['sid', 'bs', 'ot', 'br']] AS found
    FROM decoded WHERE len(string_split(sent, '"')) % 2 = 1
), played AS (
    SELECT regexp_extract(found[1], '^sid="([^"]+)"$', 1) AS sid, request_time, found[2] = 'bs' AS stalled,
           if(found[3] = 'ot=v', TRY_CAST(regexp_extract(found[4][4:], '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*$', 1) AS INTEGER), NULL) AS bitrate
    FROM items
)
SELECT sid, count(*) AS requests, min(request_time) AS started_at, count(*) FILTER (stalled) AS stalls,
       avg(bitrate) AS mean_bitrate, count(*) FILTER (bitrate < bitrate_before) AS downshifts
FROM (SELECT *, lag(bitrate) OVER (PARTITION BY sid, bitrate IS NULL ORDER BY request_time, bitrate) AS bitrate_before
      FROM played WHERE sid <> '')
GROUP BY ALL
