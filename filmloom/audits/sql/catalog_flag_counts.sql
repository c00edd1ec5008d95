-- uses: catalog_texts
WITH flags AS (
    SELECT 'adult' AS column_name, adult AS flag_text FROM catalog_texts WHERE upload_no IS NULL
    UNION ALL
    SELECT 'video', video FROM catalog_texts WHERE upload_no IS NULL AND adult = 'False'
)
SELECT
    column_name,
    flag_text,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, flag_text)::INT AS place
FROM flags
WHERE flag_text IS NOT NULL
GROUP BY column_name, flag_text
