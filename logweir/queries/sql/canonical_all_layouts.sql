-- uses: canonical_lines
SELECT * EXCLUDE (layout) FROM canonical_lines
