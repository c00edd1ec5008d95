-- uses: distinct_films
WITH counted AS (
    FROM film_ratings
    WHERE user_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
)
SELECT
    kaggle_id,
    title,
    vote_average,
    count(rating) AS rating_count,
    avg(rating) AS mean_rating,
    median(rating) AS median_rating,
    avg((rating >= 4)::INT) AS liked_share
FROM distinct_films LEFT JOIN counted ON kaggle_id = movie_id
GROUP BY ALL
