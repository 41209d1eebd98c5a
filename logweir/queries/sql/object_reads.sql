-- One row for each time that a successful launch reads an object.
-- uses: expand_input_lists
SELECT run_id, started_at, project, uri
FROM expand_input_lists JOIN ingest_runs USING (run_id)
WHERE status = 'matched' AND run_id NOT IN (SELECT run_id FROM expand_input_lists WHERE status = 'not_found')
