-- A full refresh over all loads, nothing pruned.
-- uses: typed_records, typed_catalog, merge_rating_counts
WITH films AS (
    FROM typed_records
    WHERE verdict = 'film'
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY record_id) = 1
)
SELECT
    film.imdb_id, id AS kaggle_id, listing.title, original_title, tagline, belongs_to_collection,
    url AS wikipedia_url, imdb_link,
    if(runtime = 0, running_time, runtime) AS runtime,
    if(listing.budget = 0, film.budget, listing.budget::DOUBLE) AS budget,
    if(revenue = 0, box_office, revenue) AS revenue,
    listing.release_date, popularity, vote_average, vote_count, genres, original_language, overview,
    spoken_languages, country, production_companies, production_countries, distributor, producers,
    director, starring, cinematography, editors, writers, composers, based_on,
    coalesce(COLUMNS('^rating_'), 0)
FROM films AS film
JOIN typed_catalog AS listing ON film.imdb_id IS NOT DISTINCT FROM listing.imdb_id
LEFT JOIN merge_rating_counts ON id = movie_id
WHERE adult = 'False'
