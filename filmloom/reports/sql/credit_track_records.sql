-- uses: distinct_films, film_rating_summary
WITH credited AS (
    SELECT DISTINCT kaggle_id, release_date, revenue, credit, trim(unnest(people), ' ') AS person
    FROM distinct_films UNPIVOT (
        people FOR credit IN (
            director, producers, starring, cinematography, editors, writers, composers
        )
    )
)
SELECT
    credit,
    person,
    count(*) AS film_count,
    min(release_date) AS first_release,
    max(release_date) AS last_release,
    coalesce(sum(revenue) FILTER (revenue > 0), 0) AS total_revenue,
    sum(film.rating_count)::BIGINT AS rating_count,
    sum(film.mean_rating * film.rating_count) / sum(film.rating_count) AS mean_rating
FROM credited JOIN film_rating_summary AS film USING (kaggle_id)
WHERE person <> ''
GROUP BY credit, person
