-- uses: distinct_films
WITH likes AS (
    SELECT DISTINCT kaggle_id, title, user_id
    FROM distinct_films JOIN film_ratings ON kaggle_id = movie_id
    WHERE user_id IS NOT NULL AND rating BETWEEN 4.0 AND 5.0
),
counted AS (SELECT *, count(*) OVER (PARTITION BY kaggle_id) AS fans FROM likes),
partners AS (
    SELECT
        own.kaggle_id, own.fans, other.kaggle_id AS similar_id, other.title AS similar_title,
        other.fans AS similar_fans, count(*) AS shared_fans
    FROM counted AS own JOIN counted AS other USING (user_id)
    WHERE own.kaggle_id <> other.kaggle_id
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT
    kaggle_id,
    (row_number() OVER (
        PARTITION BY kaggle_id
        ORDER BY ((shared_fans::HUGEINT * shared_fans) << 64) // similar_fans DESC, similar_id
    ))::INT AS place,
    similar_id,
    similar_title,
    shared_fans,
    shared_fans / sqrt(fans * similar_fans) AS similarity
FROM partners
QUALIFY place <= 10
