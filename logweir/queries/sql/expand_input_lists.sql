WITH lists AS (
    SELECT run_id,
           list_filter([regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                        FOR piece IN string_split(input_file_list, ',')], lambda piece: piece <> '') AS entries
    FROM ingest_runs
), entries AS (
    SELECT run_id, CAST(generate_subscripts(entries, 1) AS INTEGER) AS entry_no, unnest(entries) AS entry FROM lists
), hits AS (
    SELECT entry, uri
    FROM (SELECT DISTINCT entry, translate(regexp_replace(entry, '[!%_]', '!\0', 'g'), '*?', '%_') AS pattern
          FROM entries WHERE regexp_matches(entry, '[*?]'))
    JOIN log_objects ON len(string_split(uri, '/')) = len(string_split(entry, '/')) AND uri LIKE pattern ESCAPE '!'
    UNION
    SELECT uri, uri FROM log_objects
)
SELECT run_id, entry_no, entry, uri,
       CASE WHEN uri IS NOT NULL THEN 'matched' WHEN regexp_matches(entry, '[*?]') THEN 'empty_glob'
            ELSE 'not_found' END AS status
FROM entries LEFT JOIN hits USING (entry)
