-- uses: match_sources
SELECT
    row_no,
    imdb_id,
    companies,
    production_companies,
    list_filter(companies, lambda name: NOT contains(coalesce(production_companies, ''), name))
        AS unconfirmed
FROM match_sources
