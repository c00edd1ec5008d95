-- uses: record_facts
WITH films AS (
    SELECT
        imdb_id,
        regexp_extract(link, 'tt[0-9]{7,}') AS full_id,
        first(full_id) OVER (PARTITION BY imdb_id ORDER BY record_no) AS kept_full_id
    FROM record_facts
    WHERE upload_no IS NULL AND verdict = 'film' AND imdb_id IS NOT NULL
)
SELECT
    imdb_id,
    list_sort(list(DISTINCT full_id)) AS full_ids,
    kept_full_id,
    count(*) FILTER (full_id <> kept_full_id) AS lost_records
FROM films
GROUP BY imdb_id, kept_full_id
HAVING lost_records > 0
