-- uses: record_cells
SELECT
    key_name,
    count(*) AS present_count,
    count(*) FILTER (json_kind = 'VARCHAR') AS string_count,
    count(*) FILTER (json_kind = 'ARRAY') AS list_count,
    count(*) FILTER (json_kind = 'NULL') AS null_count,
    count(*) FILTER (json_kind NOT IN ('VARCHAR', 'ARRAY', 'NULL')) AS other_count,
    (SELECT count(*) FROM infoboxes) - count(*) AS absent_count,
    min(record_no) AS first_record_no
FROM record_cells
WHERE upload_no IS NULL
GROUP BY key_name
