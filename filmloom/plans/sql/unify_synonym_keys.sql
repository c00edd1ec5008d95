-- uses: unified_cells
SELECT record_no, key_name, source_key, kind, texts FROM unified_cells WHERE upload_no IS NULL
