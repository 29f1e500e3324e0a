-- uses: clean_registry_lines
SELECT * EXCLUDE (received_at, source_url) FROM clean_registry_lines
