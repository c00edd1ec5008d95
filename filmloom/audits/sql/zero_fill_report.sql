-- uses: paired_amounts
SELECT
    row_no,
    field_name,
    record_no,
    imdb_id,
    infobox_value AS filled_value,
    CASE
        WHEN infobox_value IS NULL THEN 'now_null'
        WHEN infobox_value = 0 THEN 'still_zero'
        ELSE 'filled'
    END AS outcome
FROM paired_amounts
WHERE catalog_value = 0
