-- uses: typed_records, first_records, prune_sparse_keys
WITH kept AS (SELECT key_name FROM prune_sparse_keys WHERE kept)
SELECT
    record_no,
    imdb_id,
    if('url' IN (FROM kept), url, NULL) AS url,
    if('imdb_link' IN (FROM kept), imdb_link, NULL) AS imdb_link,
    if('title' IN (FROM kept), title, NULL) AS title,
    if('Box office' IN (FROM kept), box_office, NULL) AS box_office,
    if('Budget' IN (FROM kept), budget, NULL) AS budget,
    if('Release date' IN (FROM kept), release_date, NULL) AS release_date,
    if('Running time' IN (FROM kept), running_time, NULL) AS running_time,
    if('Language' IN (FROM kept), languages, NULL) AS languages,
    if('Production company(s)' IN (FROM kept), companies, NULL) AS companies,
    if('Country' IN (FROM kept), country, NULL) AS country,
    if('Distributor' IN (FROM kept), distributor, NULL) AS distributor,
    if('Producer(s)' IN (FROM kept), producers, NULL) AS producers,
    if('Director' IN (FROM kept), director, NULL) AS director,
    if('Starring' IN (FROM kept), starring, NULL) AS starring,
    if('Cinematography' IN (FROM kept), cinematography, NULL) AS cinematography,
    if('Editor(s)' IN (FROM kept), editors, NULL) AS editors,
    if('Writer(s)' IN (FROM kept), writers, NULL) AS writers,
    if('Composer(s)' IN (FROM kept), composers, NULL) AS composers,
    if('Based on' IN (FROM kept), based_on, NULL) AS based_on
FROM typed_records SEMI JOIN first_records USING (record_id)
