-- uses: distinct_films, film_rating_summary
WITH shelved AS (
    SELECT DISTINCT
        kaggle_id,
        unnest(regexp_extract_all(genres, '''name'': ''([^'']+)''', 1)) AS genre
    FROM distinct_films
)
SELECT
    genre,
    row_number() OVER (
        PARTITION BY genre ORDER BY mean_rating DESC, rating_count DESC, kaggle_id
    )::INT AS place,
    kaggle_id,
    title,
    rating_count,
    mean_rating
FROM film_rating_summary JOIN shelved USING (kaggle_id)
WHERE rating_count >= 20
QUALIFY place <= 10
