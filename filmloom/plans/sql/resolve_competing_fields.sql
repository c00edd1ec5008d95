-- uses: match_sources, choose_source_precedence
WITH offers AS (
    SELECT
        row_no,
        imdb_id,
        unnest(['infobox', 'catalog']) AS source,
        nullif(nullif(unnest([title_wiki, title_kaggle]), ''), '[]') AS title,
        nullif(unnest([running_time, runtime]), 0) AS runtime,
        nullif(unnest([budget_wiki, budget_kaggle::DOUBLE]), 0) AS budget,
        nullif(unnest([box_office, revenue]), 0) AS revenue,
        unnest([release_date_wiki, release_date_kaggle]) AS release_date
    FROM match_sources
),
chosen AS (
    SELECT row_no, field_name, source, value
    FROM (SELECT row_no, source, COLUMNS(* EXCLUDE (row_no, imdb_id, source))::VARCHAR FROM offers)
    UNPIVOT (value FOR field_name IN (title, runtime, budget, revenue, release_date))
    JOIN choose_source_precedence USING (field_name)
    QUALIFY row_number() OVER (PARTITION BY row_no, field_name ORDER BY source <> winner) = 1
)
SELECT
    row_no,
    imdb_id,
    max(value) FILTER (field_name = 'title') AS title,
    max(source) FILTER (field_name = 'title') AS title_source,
    max(value) FILTER (field_name = 'runtime')::DOUBLE AS runtime,
    max(source) FILTER (field_name = 'runtime') AS runtime_source,
    max(value) FILTER (field_name = 'budget')::DOUBLE AS budget,
    max(source) FILTER (field_name = 'budget') AS budget_source,
    max(value) FILTER (field_name = 'revenue')::DOUBLE AS revenue,
    max(source) FILTER (field_name = 'revenue') AS revenue_source,
    max(value) FILTER (field_name = 'release_date')::DATE AS release_date,
    max(source) FILTER (field_name = 'release_date') AS release_date_source
FROM (SELECT row_no, imdb_id FROM match_sources) LEFT JOIN chosen USING (row_no)
GROUP BY row_no, imdb_id
