-- uses: reconciled_pairs, match_sources, film_keys, prune_sparse_keys
WITH extras AS (
    SELECT record_no, list(key_name ORDER BY key_name) AS key_names
    FROM film_keys JOIN prune_sparse_keys USING (key_name)
    WHERE kept AND filled AND key_name NOT IN (
        'imdb_id', 'url', 'imdb_link', 'title', 'Box office', 'Budget', 'Release date',
        'Running time', 'Language', 'Production company(s)', 'Country', 'Distributor',
        'Producer(s)', 'Director', 'Starring', 'Cinematography', 'Editor(s)', 'Writer(s)',
        'Composer(s)', 'Based on'
    )
    GROUP BY record_no
)
SELECT
    movie.*,
    title_wiki,
    running_time,
    budget_wiki,
    box_office,
    release_date_wiki,
    languages,
    companies,
    coalesce(key_names, []) AS extra_keys
FROM reconciled_pairs AS movie JOIN match_sources USING (row_no) LEFT JOIN extras USING (record_no)
