-- Each record's verdict, link, id and title.
-- uses: all_records, record_cells
WITH gathered AS (
    SELECT
        record_id,
        list(key_name) AS key_names,
        max(texts[1]) FILTER (key_name = 'imdb_link' AND kind = 'string') AS link,
        max(texts[1]) FILTER (key_name = 'title' AND kind = 'string') AS title
    FROM record_cells
    GROUP BY record_id
)
SELECT
    record_id,
    upload_no,
    record_no,
    coalesce(key_names, []) AS present,
    CASE
        WHEN body IS NULL THEN 'not_object'
        WHEN NOT list_has_any(present, ['Director', 'Directed by']) THEN 'no_director'
        WHEN NOT list_contains(present, 'imdb_link') THEN 'no_link'
        WHEN list_contains(present, 'No. of episodes') THEN 'series'
        ELSE 'film'
    END AS verdict,
    link,
    nullif(regexp_extract(link, 'tt[0-9]{7}'), '') AS imdb_id,
    title
FROM all_records LEFT JOIN gathered USING (record_id)
