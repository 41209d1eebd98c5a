-- The host and path of each logged URL by the grammar of RFC 2396.
-- uses: parsed_lines, vendor_objects
WITH pieces AS (
    SELECT url, unnest(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)',
                                      ['scheme', 'authority', 'path']))
    FROM (SELECT f['csUri'] AS url FROM parsed_lines UNION SELECT url FROM vendor_objects)
), judged AS (
    SELECT *,
           scheme <> '' AND authority = '' AND NOT starts_with(path, '/') AS is_opaque,
           regexp_full_match(url, '([^\p{Cc}\p{Z}"<>\\^`{|}%]|%[0-9A-Fa-f]{2})*')
               AND NOT regexp_matches(url, '#.*#')
               AND (url = '' OR url NOT IN (scheme, scheme || '//'))
               AND (scheme <> '' OR NOT regexp_matches(url, '^[^/?#]*:'))
               AND (is_opaque OR NOT regexp_matches(path, '[\[\]]')) AS is_valid,
           regexp_extract(authority, '^//(?:[^@]*@)?(\[[0-9A-Fa-f:.]+\]|[^:@]*)(?::[0-9]*)?$', 1) AS host
    FROM pieces
)
SELECT url,
       if(is_valid AND regexp_full_match(host, '(?i)\[.*\]|[0-9]{1,3}(\.[0-9]{1,3}){3}|[a-z0-9]([a-z0-9-]*[a-z0-9])?\.?'
          || '|([a-z0-9]([a-z0-9-]*[a-z0-9])?\.)+[a-z]([a-z0-9-]*[a-z0-9])?\.?'), host, NULL) AS url_host,
       CASE WHEN NOT is_valid THEN url WHEN NOT is_opaque THEN path END AS url_path
FROM judged
