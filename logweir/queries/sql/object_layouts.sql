-- The file name and layout of every uri, listed or not.
SELECT uri, file_name, layouts.layout
FROM (SELECT uri, coalesce(nullif(regexp_extract(uri, '(?s)^gs://[^/]*/(.+)$', 1), ''), uri) AS file_name
      FROM (SELECT uri FROM log_objects UNION SELECT uri FROM log_lines))
LEFT JOIN layouts ON layouts.layout = CASE
    WHEN regexp_matches(file_name, '(?s)(^|/)E[^/]*$|^E.*/$') THEN 'cloudfront'
    WHEN lower(file_name) LIKE '%aws%' THEN 'cloudfront_legacy'
    WHEN lower(file_name) LIKE '%akamai%' THEN 'akamai'
    WHEN lower(file_name) LIKE '%raiway%' THEN 'raiway'
    WHEN lower(file_name) LIKE '%sn-%' THEN 'housecdn' END
