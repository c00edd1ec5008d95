-- The records of every load, numbered in source order. The first load has no upload_no.
SELECT
    row_number() OVER (ORDER BY upload_no NULLS FIRST, record_no) AS record_id,
    upload_no,
    record_no,
    CASE WHEN json_type(TRY_CAST(record_json AS JSON)) = 'OBJECT' THEN record_json END AS body
FROM (FROM infoboxes UNION ALL BY NAME FROM infobox_uploads)
