SELECT user_id, movie_id, rating, rated_epoch
FROM (FROM film_ratings UNION ALL BY NAME FROM rating_uploads)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC NULLS LAST, rating DESC
) = 1
