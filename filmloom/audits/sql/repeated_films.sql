-- uses: movies_with_ratings
WITH totals AS (
    SELECT
        imdb_id,
        kaggle_id,
        list_sum([*COLUMNS('^rating_')]) AS ratings,
        row_number() OVER (PARTITION BY imdb_id, kaggle_id) AS turn
    FROM movies_with_ratings
)
SELECT
    imdb_id,
    count(*) AS row_count,
    count(DISTINCT kaggle_id) AS id_count,
    sum(ratings)::BIGINT AS ratings_shown,
    sum(ratings) FILTER (turn = 1)::BIGINT AS ratings_once
FROM totals
GROUP BY imdb_id
HAVING row_count > 1
