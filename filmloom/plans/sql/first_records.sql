-- The earliest film record of each id in the first load.
-- uses: record_facts
SELECT record_id, record_no, imdb_id, title, count(*) OVER (PARTITION BY imdb_id) AS copies
FROM record_facts
WHERE upload_no IS NULL AND verdict = 'film'
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY record_no) = 1
