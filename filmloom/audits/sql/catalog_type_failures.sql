-- uses: catalog_fields
WITH stored AS (
    FROM (FROM film_catalog WHERE adult = 'False') UNPIVOT INCLUDE NULLS (
        raw_text FOR column_name IN (
            budget, id, popularity, release_date, revenue, runtime, vote_average, vote_count
        )
    )
)
SELECT
    row_no,
    column_name,
    if(readable IS NULL, 'missing', 'unreadable') AS problem,
    raw_text,
    column_name IN ('budget', 'id', 'popularity', 'release_date') AS fatal
FROM stored LEFT JOIN (FROM catalog_fields WHERE upload_no IS NULL) USING (row_no, column_name)
WHERE NOT coalesce(readable, column_name <> 'budget')
