-- uses: first_records
SELECT record_no, imdb_id, title, copies FROM first_records
