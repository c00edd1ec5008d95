-- uses: record_cells
WITH seen AS (
    SELECT
        key_name,
        row_number() OVER (ORDER BY min(record_no), key_name)::INT AS column_no,
        count(*) FILTER (kind <> 'null') AS filled_count
    FROM record_cells
    WHERE upload_no IS NULL
    GROUP BY key_name
),
spelled AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY lower(key_name) ORDER BY column_no)
            + (lower(key_name) IN ('', 'record_no'))::INT AS spelling
    FROM seen
)
SELECT
    key_name,
    column_no,
    if(spelling = 1, key_name, key_name || '__' || spelling) AS column_name,
    filled_count
FROM spelled
