-- Every log line with its trimmed text and its tokens under both ways of splitting.
SELECT *,
       text <> '' AND NOT starts_with(text, '#') AS is_data,
       regexp_split_to_array(text, '[ \t\n\x0B\f\r]+') AS words,
       string_split(line, chr(9)) AS cells
FROM (SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM log_lines)
