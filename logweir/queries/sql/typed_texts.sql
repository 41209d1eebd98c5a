-- What every token means as an integer, a double and a float.
-- uses: trimmed_lines
SELECT text,
       TRY_CAST(regexp_extract(text, '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*$', 1) AS INTEGER) AS as_int,
       if(isfinite(TRY_CAST(digits AS DOUBLE)), TRY_CAST(digits AS DOUBLE), NULL) AS as_double,
       if(isfinite(TRY_CAST(digits AS FLOAT)), TRY_CAST(digits AS FLOAT), NULL) AS as_float
FROM (SELECT text, regexp_extract(text, '^[\x00-\x20]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\x00-\x20]*$', 1) AS digits
      FROM (SELECT DISTINCT unnest(words || cells) AS text FROM trimmed_lines))
WHERE digits <> ''
