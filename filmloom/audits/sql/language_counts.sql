-- uses: match_sources, record_cells
WITH stated AS (
    SELECT record_no, kind, texts
    FROM record_cells
    WHERE upload_no IS NULL AND key_name = 'Language' AND kind IN ('string', 'list')
)
SELECT *, count(*) AS pair_count
FROM (
    SELECT 'infobox' AS source_name, coalesce(kind, 'none') AS kind, texts AS languages
    FROM match_sources LEFT JOIN stated USING (record_no)
    UNION ALL
    SELECT
        'catalog',
        if(original_language IS NULL, 'none', 'string'),
        if(original_language IS NULL, NULL, [original_language])
    FROM match_sources
)
GROUP BY ALL
