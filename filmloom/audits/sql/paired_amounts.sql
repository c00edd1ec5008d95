-- Three rows per pair: both sources' runtime, budget and revenue.
-- uses: match_sources
SELECT
    row_no,
    record_no,
    imdb_id,
    unnest(['runtime', 'budget', 'revenue']) AS field_name,
    unnest([running_time, budget_wiki, box_office]) AS infobox_value,
    unnest([runtime, budget_kaggle::DOUBLE, revenue]) AS catalog_value
FROM match_sources
