-- uses: film_keys, first_records
WITH counts AS (
    SELECT
        key_name,
        (SELECT count(*) FROM first_records) AS film_count,
        count(*) FILTER (filled) AS filled_count
    FROM film_keys
    GROUP BY key_name
)
SELECT
    key_name,
    film_count,
    film_count - filled_count AS null_count,
    10 * null_count < 9 * film_count AS kept
FROM counts
