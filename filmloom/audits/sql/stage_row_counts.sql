-- uses: select_film_records, first_records, clean_catalog, match_sources, date_conflicts
-- uses: rating_counts
SELECT 'infobox_records' AS stage, count(*) AS row_count FROM infoboxes
UNION ALL SELECT 'film_records', count(*) FROM select_film_records WHERE verdict = 'film'
UNION ALL SELECT 'distinct_films', count(*) FROM first_records
UNION ALL SELECT 'catalog_rows', count(*) FROM film_catalog
UNION ALL SELECT 'non_adult_rows', count(*) FROM film_catalog WHERE adult = 'False'
UNION ALL SELECT 'typed_rows', count(*) FROM clean_catalog
UNION ALL SELECT 'matched_rows', count(*) FROM match_sources
UNION ALL SELECT 'without_date_conflicts', count(*)
    FROM match_sources ANTI JOIN date_conflicts USING (row_no)
UNION ALL SELECT 'rating_rows', count(*) FROM film_ratings
UNION ALL SELECT 'countable_ratings', count(user_id)
    FROM film_ratings WHERE movie_id IS NOT NULL AND NOT isnan(rating)
UNION ALL SELECT 'rated_films', count(*) FROM rating_counts
