-- uses: clean_infoboxes, clean_catalog, match_sources
SELECT
    'infobox' AS source_name,
    record_no AS source_no,
    imdb_id,
    title,
    if(imdb_id IN (SELECT imdb_id FROM film_catalog), 'catalog_row_dropped', 'absent') AS reason
FROM clean_infoboxes ANTI JOIN match_sources USING (record_no)
UNION ALL
SELECT
    'catalog', row_no, imdb_id, title,
    if(regexp_full_match(imdb_id, 'tt[0-9]{7}'), 'absent', 'unusual_id')
FROM clean_catalog ANTI JOIN match_sources USING (row_no)
