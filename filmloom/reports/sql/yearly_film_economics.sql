-- uses: distinct_films, match_sources
WITH films AS (
    SELECT
        year(film.release_date)::INT AS release_year,
        film.budget,
        film.revenue,
        film.budget > 0 AND film.revenue > 0 AS costed,
        pair.budget_kaggle = 0 OR pair.revenue = 0 AS was_unknown
    FROM distinct_films AS film JOIN match_sources AS pair USING (row_no)
    WHERE film.release_date IS NOT NULL
)
SELECT
    release_year,
    count(*) AS film_count,
    count(*) FILTER (costed) AS costed_count,
    count(*) FILTER (costed AND was_unknown) AS rescued_count,
    sum(budget) FILTER (costed) AS total_budget,
    sum(revenue) FILTER (costed) AS total_revenue,
    median(revenue / nullif(budget, 0)) FILTER (costed) AS median_return
FROM films
GROUP BY release_year
