-- uses: record_cells, title_keys
WITH cells AS (
    SELECT *, key_name IN (FROM title_keys) AS moves FROM record_cells WHERE upload_no IS NULL
)
SELECT
    record_no,
    key_name AS title_key,
    texts AS titles,
    1 + count(*) FILTER (NOT moves AND key_name <> 'alt_titles') OVER (PARTITION BY record_no)::INT
        AS keys_left
FROM cells
QUALIFY moves
