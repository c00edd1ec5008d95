-- uses: match_sources
SELECT
    year(release_date_wiki)::INT AS infobox_year,
    year(release_date_kaggle)::INT AS catalog_year,
    count(*) AS pair_count,
    count(*) FILTER (release_date_wiki = release_date_kaggle) AS same_day_count
FROM match_sources
WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
GROUP BY ALL
