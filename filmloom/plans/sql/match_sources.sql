-- uses: clean_infoboxes, clean_catalog
SELECT
    row_no,
    film.* RENAME (title AS title_wiki, budget AS budget_wiki, release_date AS release_date_wiki),
    listing.* EXCLUDE (row_no, imdb_id)
        RENAME (title AS title_kaggle, budget AS budget_kaggle, release_date AS release_date_kaggle)
FROM clean_infoboxes AS film
JOIN clean_catalog AS listing ON film.imdb_id IS NOT DISTINCT FROM listing.imdb_id
