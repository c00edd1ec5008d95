WITH files AS (
    SELECT 'catalog' AS source_name, *, [
        'adult', 'belongs_to_collection', 'budget', 'genres', 'id', 'imdb_id', 'original_language',
        'original_title', 'overview', 'popularity', 'production_companies', 'production_countries',
        'release_date', 'revenue', 'runtime', 'spoken_languages', 'tagline', 'title', 'video',
        'vote_average', 'vote_count'
    ] AS expected
    FROM catalog_files
    UNION ALL
    SELECT 'ratings', *, ['userId', 'movieId', 'rating', 'timestamp'] FROM rating_files
),
headers AS (
    SELECT
        *,
        regexp_extract(file_text, '^(?:\r?\n)*((?:"[^"]*"|[^"\r\n])*)', 1) AS line,
        regexp_extract_all(if(line = '', '', line || ','), '((?:"[^"]*")+|[^,]*),', 1)
            .list_transform(lambda f: if(f ^@ '"', replace(f[2:-2], '""', '"'), f)) AS names
    FROM files
)
SELECT
    source_name,
    file_no,
    list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing_columns,
    list_filter(names, lambda name: NOT list_contains(expected, name)) AS unknown_columns,
    len(missing_columns) = 0 AS accepted,
    places <> list_sort(places) AS reordered
FROM (
    SELECT *, [list_position(names, e) FOR e IN expected IF list_contains(names, e)] AS places
    FROM headers
)
