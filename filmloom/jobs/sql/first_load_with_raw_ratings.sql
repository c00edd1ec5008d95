-- uses: reconciled_pairs, date_conflicts
SELECT
    * EXCLUDE (row_no),
    (SELECT count(*) FROM film_ratings WHERE movie_id = kaggle_id) AS raw_ratings
FROM reconciled_pairs ANTI JOIN date_conflicts USING (row_no)
