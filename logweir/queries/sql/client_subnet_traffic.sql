-- uses: stored_requests
WITH spellings AS (
    SELECT client_ip, string_split(client_ip, '.') AS octets,
           [if(half = '', [], string_split(half, ':')) FOR half IN string_split(lower(client_ip), '::')] AS halves,
           CASE WHEN len(halves) = 1 THEN halves[1]
                WHEN len(halves) = 2 AND len(flatten(halves)) < 8
                THEN halves[1] || ['0' FOR gap IN range(8 - len(flatten(halves)))] || halves[2] END AS parts
    FROM (SELECT DISTINCT client_ip FROM loaded_requests)
), valid AS (
    SELECT client_ip, octets AS address, array_to_string(octets[:3], '.') || '.0/24' AS subnet
    FROM spellings
    WHERE len(octets) = 4 AND octets = [coalesce(CAST(TRY_CAST(octet AS UTINYINT) AS VARCHAR), '.') FOR octet IN octets]
    UNION ALL
    SELECT client_ip, [coalesce(nullif(ltrim(part, '0'), ''), '0') FOR part IN parts] AS address,
           array_to_string(address[:3], ':') || '::/48'
    FROM spellings
    WHERE regexp_full_match(array_to_string(parts, ':'), '[0-9a-f]{1,4}(:[0-9a-f]{1,4}){7}')
)
SELECT coalesce(subnet, 'invalid') AS subnet, count(*) AS requests, sum(known_bytes) AS bytes,
       count(*) FILTER (is_server_error) AS server_errors, count(DISTINCT address) AS addresses
FROM stored_requests LEFT JOIN valid USING (client_ip)
GROUP BY ALL
