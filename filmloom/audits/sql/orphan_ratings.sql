-- uses: reconcile_movies, clean_catalog
SELECT
    movie_id,
    CASE
        WHEN movie_id IS NULL THEN 'no_id'
        WHEN movie_id IN (SELECT id FROM clean_catalog) THEN 'no_infobox'
        ELSE 'not_in_catalog'
    END AS reason,
    count(*) AS row_count,
    count(DISTINCT user_id) AS user_count
FROM film_ratings ANTI JOIN reconcile_movies ON movie_id = kaggle_id
GROUP BY movie_id
