-- uses: appended_records, quarantine_rejected_lines
SELECT destination, date_start, count(*) AS recovered_rows, count(DISTINCT file_name) AS files,
       sum(greatest(total_bytes, 0)) AS bytes
FROM appended_records SEMI JOIN quarantine_rejected_lines USING (uri, line_no)
WHERE rule_set = 'draft'
GROUP BY ALL
