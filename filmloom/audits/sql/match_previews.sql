-- The columns of a pair that a spot check looks at.
-- uses: match_sources
SELECT
    row_no, record_no, imdb_id, title_wiki, title_kaggle, running_time, runtime, budget_wiki,
    budget_kaggle, box_office, revenue, release_date_wiki, release_date_kaggle
FROM match_sources
