-- uses: record_cells
WITH seen AS (SELECT upload_no, key_name, count(*) AS n FROM record_cells GROUP BY ALL),
sizes AS (SELECT upload_no, count(*) AS upload_rows FROM infobox_uploads GROUP BY upload_no),
counts AS (
    SELECT
        sizes.upload_no,
        key_name,
        upload_rows,
        (SELECT count(*) FROM infoboxes) AS base_rows,
        coalesce(max(n) FILTER (seen.upload_no IS NULL), 0) AS base_count,
        coalesce(max(n) FILTER (seen.upload_no IS NOT NULL), 0) AS upload_count
    FROM sizes JOIN seen ON seen.upload_no = sizes.upload_no OR seen.upload_no IS NULL
    GROUP BY sizes.upload_no, key_name, upload_rows
)
SELECT
    upload_no,
    key_name,
    base_count,
    upload_count,
    if(base_rows = 0, 0, base_count / base_rows) AS base_share,
    upload_count / upload_rows AS upload_share,
    CASE
        WHEN base_count = 0 THEN 'new'
        WHEN upload_count = 0 THEN 'gone'
        WHEN 10 * abs(base_count * upload_rows - upload_count * base_rows) > base_rows * upload_rows
            THEN 'shifted'
        ELSE 'stable'
    END AS drift
FROM counts
