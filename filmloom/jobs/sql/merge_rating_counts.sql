-- uses: counts_per_load
SELECT movie_id, sum(COLUMNS('^rating_'))::BIGINT, max(upload_no) AS last_upload_no
FROM counts_per_load
GROUP BY movie_id
