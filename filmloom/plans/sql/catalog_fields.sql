-- One row per field that is to be typed and is not missing, with its value if that is readable.
-- uses: catalog_texts
SELECT
    upload_no,
    row_no,
    column_name,
    trim(stored, ' ') AS bare,
    CASE
        WHEN column_name IN ('budget', 'id', 'vote_count')
            THEN regexp_full_match(bare, '[+-]?\d+') AND TRY_CAST(bare AS BIGINT) IS NOT NULL
        WHEN column_name = 'release_date'
            THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d')
                AND bare >= '0001'
                AND TRY_CAST(bare AS DATE) IS NOT NULL
        ELSE regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(TRY_CAST(bare AS DOUBLE)), false)
    END AS readable
FROM catalog_texts UNPIVOT (
    stored FOR column_name IN (
        budget, id, popularity, release_date, revenue, runtime, vote_average, vote_count
    )
)
