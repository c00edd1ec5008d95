-- uses: clean_catalog
WITH ratings AS (
    SELECT count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM film_ratings)
),
listings AS (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (row_no))) FROM clean_catalog)
SELECT
    table_name,
    name AS column_name,
    CASE
        WHEN name IN ('user_id', 'movie_id', 'rated_epoch', 'budget', 'id', 'vote_count')
            THEN 'bigint'
        WHEN name IN ('rating', 'popularity', 'revenue', 'runtime', 'vote_average') THEN 'double'
        WHEN name = 'release_date' THEN 'date'
        ELSE 'string'
    END AS type_name,
    row_count - value AS null_count,
    value AS filled_count
FROM (
    SELECT 'film_ratings' AS table_name, * FROM (UNPIVOT ratings ON * EXCLUDE (row_count))
    UNION ALL
    SELECT 'clean_catalog', * FROM (UNPIVOT listings ON * EXCLUDE (row_count))
)
