-- The ten half-step counts of each film in each load.
SELECT
    upload_no,
    movie_id,
    sum(has_user) FILTER (rating = 0.5)::BIGINT AS rating_0_5,
    sum(has_user) FILTER (rating = 1.0)::BIGINT AS rating_1_0,
    sum(has_user) FILTER (rating = 1.5)::BIGINT AS rating_1_5,
    sum(has_user) FILTER (rating = 2.0)::BIGINT AS rating_2_0,
    sum(has_user) FILTER (rating = 2.5)::BIGINT AS rating_2_5,
    sum(has_user) FILTER (rating = 3.0)::BIGINT AS rating_3_0,
    sum(has_user) FILTER (rating = 3.5)::BIGINT AS rating_3_5,
    sum(has_user) FILTER (rating = 4.0)::BIGINT AS rating_4_0,
    sum(has_user) FILTER (rating = 4.5)::BIGINT AS rating_4_5,
    sum(has_user) FILTER (rating = 5.0)::BIGINT AS rating_5_0
FROM (
    SELECT *, (user_id IS NOT NULL)::INT AS has_user
    FROM (FROM film_ratings UNION ALL BY NAME FROM rating_uploads)
)
WHERE movie_id IS NOT NULL AND NOT isnan(rating)
GROUP BY upload_no, movie_id
