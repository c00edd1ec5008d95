SELECT
    upload_no,
    count(*) AS appended_rows,
    ((SELECT count(*) FROM film_ratings) + sum(count(*)) OVER (ORDER BY upload_no))::BIGINT
        AS stored_rows
FROM rating_uploads
GROUP BY upload_no
