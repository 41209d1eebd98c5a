-- The JSON vendor's lines as documents, with their time and URL if these have the right type.
SELECT uri, line_no, document,
       if(json_type(document, '$.at') IN ('BIGINT', 'UBIGINT'),
          TRY_CAST(document ->> '$.at' AS BIGINT), NULL) AS millis,
       if(json_type(document, '$.url') = 'VARCHAR', document ->> '$.url', NULL) AS url
FROM (SELECT *, TRY_CAST(line AS JSON) AS document FROM log_lines WHERE contains(uri, 'newvendor-'))
