-- Every line as each layout would read it: its token count, time text and valid time.
-- uses: trimmed_lines, layout_shapes
WITH texts AS (
    SELECT uri, line_no, layout, is_data, split_on, width,
           if(split_on = 'tab', cells, words) AS tokens,
           CASE WHEN layout LIKE 'akamai%' THEN coalesce(tokens[places[list_position(names, 'request_time')] + 1], '')
                WHEN layout LIKE 'cloudfront%' THEN concat(tokens[places[list_position(names, 'date')] + 1], ' ',
                                                           tokens[places[list_position(names, 'time')] + 1])
                ELSE coalesce(tokens[places[list_position(names, 'datetime')] + 1], '') END AS time_text
    FROM trimmed_lines, layout_shapes
), clocks AS (
    SELECT *,
           epoch_ms(TRY_CAST(regexp_extract(time_text, '^.{16}(:..(\.[0-9]{1,3})?)?') AS TIMESTAMP)) AS wall,
           CASE WHEN ends_with(time_text, 'Z') THEN 0
                ELSE if(time_text[-6] = '-', -1, 1)
                     * (TRY_CAST(time_text[-5:-4] AS INTEGER) * 60 + TRY_CAST(time_text[-2:] AS INTEGER)) END AS shift,
           CASE WHEN layout LIKE 'akamai%' THEN TRY_CAST(trunc(TRY_CAST(
                    regexp_extract(time_text, '^[\x00-\x20]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\x00-\x20]*$', 1)
                    AS DOUBLE) * 1000) AS BIGINT)
                WHEN starts_with(time_text, '0000') THEN NULL
                WHEN layout LIKE 'cloudfront%' THEN if(regexp_full_match(time_text,
                    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?'), wall, NULL)
                WHEN abs(shift) <= 18 * 60 AND regexp_full_match(time_text,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)')
                    THEN wall - shift * 60000 END AS millis
    FROM texts
)
SELECT uri, line_no, layout, is_data, split_on, width, len(tokens) AS token_count, time_text,
       epoch_ms(if(millis BETWEEN -62135596800000 AND 253402300799999, millis, NULL)) AS request_time
FROM clocks
