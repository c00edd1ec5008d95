-- uses: reconcile_movies, rating_counts
SELECT movie.*, coalesce(COLUMNS('^rating_'), 0)
FROM reconcile_movies AS movie LEFT JOIN rating_counts ON kaggle_id = movie_id
