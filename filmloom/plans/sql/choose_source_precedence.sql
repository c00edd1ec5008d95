-- uses: match_sources
WITH usable AS (
    SELECT
        unnest(range(7)) AS field_no,
        unnest([
            title_wiki NOT IN ('', '[]'), running_time <> 0, budget_wiki <> 0, box_office <> 0,
            release_date_wiki IS NOT NULL, len(languages) > 0, len(companies) > 0
        ]) IS TRUE AS in_infobox,
        unnest([
            title_kaggle <> '[]', runtime <> 0, budget_kaggle <> 0, revenue <> 0,
            release_date_kaggle IS NOT NULL, original_language <> '[]', production_companies <> '[]'
        ]) IS TRUE AS in_catalog
    FROM match_sources
),
fields AS (
    SELECT
        unnest(range(7)) AS field_no,
        unnest(['title', 'runtime', 'budget', 'revenue', 'release_date', 'language', 'companies'])
            AS field_name
)
SELECT
    field_name,
    count(*) FILTER (in_infobox AND in_catalog) AS both_count,
    count(*) FILTER (in_infobox AND NOT in_catalog) AS infobox_only,
    count(*) FILTER (NOT in_infobox AND in_catalog) AS catalog_only,
    count(*) FILTER (NOT in_infobox AND NOT in_catalog) AS neither_count,
    if(infobox_only > catalog_only, 'infobox', 'catalog') AS winner
FROM fields LEFT JOIN usable USING (field_no)
GROUP BY field_name
