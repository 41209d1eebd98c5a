-- Bytes are handled as pairs of hexadecimal digits.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS bytes FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(bytes, 1) AS place, unnest(bytes) AS byte FROM texts
), strings AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM places
), starts AS (
    SELECT doc_id, place, byte, length(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats
    FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes FROM starts
), runs AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
