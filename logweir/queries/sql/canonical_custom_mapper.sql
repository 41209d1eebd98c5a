-- uses: vendor_objects, url_parts, object_layouts
SELECT uri, line_no, CAST(epoch_ms(millis) AS DATE) AS date_start, epoch_ms(millis) AS request_time,
       if(json_type(document, '$.peer') = 'VARCHAR', document ->> '$.peer', NULL) AS client_ip,
       if(json_type(document, '$.reply.code') IN ('BIGINT', 'UBIGINT'),
          TRY_CAST(document ->> '$.reply.code' AS INTEGER), NULL) AS http_status_code,
       url_host AS request_host, url_path AS request_path,
       if(json_type(document, '$.reply.bytes') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          TRY_CAST(document ->> '$.reply.bytes' AS DOUBLE), NULL) AS total_bytes,
       file_name
FROM vendor_objects JOIN object_layouts USING (uri) LEFT JOIN url_parts USING (url)
WHERE millis BETWEEN -62135596800000 AND 253402300799999
