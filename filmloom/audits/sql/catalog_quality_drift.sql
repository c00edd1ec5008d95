-- uses: catalog_texts, catalog_fields, typed_catalog
WITH faulty AS (
    SELECT upload_no, row_no, 'untypable' AS fault
    FROM (
        SELECT upload_no, row_no FROM catalog_texts
        EXCEPT
        SELECT upload_no, row_no FROM typed_catalog
    )
    UNION ALL
    SELECT upload_no, row_no, unnest([
        if(adult IN ('True', 'False'), NULL, 'no_adult_flag'),
        if(imdb_id IS NULL, 'no_imdb_id', NULL),
        if(title IS NULL, 'no_title', NULL),
        if(release_date IS NULL, 'no_release_date', NULL)
    ])
    FROM catalog_texts
    UNION ALL
    SELECT upload_no, row_no, 'zero_' || column_name
    FROM catalog_fields
    WHERE readable AND TRY_CAST(bare AS DOUBLE) = 0
),
loads AS (
    SELECT upload_no, count(*) AS row_count, unnest([
        'no_adult_flag', 'untypable', 'no_imdb_id', 'no_title', 'no_release_date', 'zero_runtime',
        'zero_budget', 'zero_revenue'
    ]) AS fault
    FROM catalog_texts
    GROUP BY upload_no
),
counts AS (
    SELECT loads.*, count(row_no) AS fault_count
    FROM loads LEFT JOIN faulty
        ON loads.fault = faulty.fault AND loads.upload_no IS NOT DISTINCT FROM faulty.upload_no
    GROUP BY ALL
),
compared AS (
    SELECT
        upload.*,
        upload.fault_count / upload.row_count AS upload_share,
        base.fault_count / base.row_count AS base_share,
        (upload.fault_count + base.fault_count) / (upload.row_count + base.row_count) AS pooled,
        sqrt(pooled * (1 - pooled) * (1 / upload.row_count + 1 / base.row_count)) AS spread
    FROM counts AS upload LEFT JOIN (FROM counts WHERE upload_no IS NULL) AS base USING (fault)
    WHERE upload.upload_no IS NOT NULL
)
SELECT * EXCLUDE (pooled, spread), (upload_share - base_share > 3 * spread) IS TRUE AS worse
FROM compared
