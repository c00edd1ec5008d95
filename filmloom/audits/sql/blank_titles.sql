-- uses: match_sources
SELECT row_no, imdb_id, id, title_wiki, original_title FROM match_sources WHERE title_kaggle IS NULL
