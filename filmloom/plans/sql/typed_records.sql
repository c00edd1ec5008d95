-- Every record with the typed columns of a film, nothing pruned.
-- uses: record_facts, unified_cells, money_amounts, release_dates, running_times
WITH cells AS (
    SELECT
        record_id,
        max(texts[1]) FILTER (key_name = 'url' AND kind = 'string') AS url,
        max(texts) FILTER (key_name = 'Language') AS languages,
        max(texts) FILTER (key_name = 'Production company(s)') AS companies,
        max(texts) FILTER (key_name = 'Country') AS country,
        max(texts) FILTER (key_name = 'Distributor') AS distributor,
        max(texts) FILTER (key_name = 'Producer(s)') AS producers,
        max(texts) FILTER (key_name = 'Director') AS director,
        max(texts) FILTER (key_name = 'Starring') AS starring,
        max(texts) FILTER (key_name = 'Cinematography') AS cinematography,
        max(texts) FILTER (key_name = 'Editor(s)') AS editors,
        max(texts) FILTER (key_name = 'Writer(s)') AS writers,
        max(texts) FILTER (key_name = 'Composer(s)') AS composers,
        max(texts) FILTER (key_name = 'Based on') AS based_on
    FROM unified_cells
    GROUP BY record_id
),
money AS (
    SELECT
        record_id,
        max(dollars) FILTER (field_name = 'box_office') AS box_office,
        max(dollars) FILTER (field_name = 'budget') AS budget
    FROM money_amounts
    GROUP BY record_id
)
SELECT
    record_id,
    verdict,
    facts.upload_no,
    facts.record_no,
    imdb_id,
    url,
    link AS imdb_link,
    title,
    box_office,
    budget,
    release_date,
    running_time,
    cells.* EXCLUDE (record_id, url)
FROM record_facts AS facts
JOIN cells USING (record_id)
JOIN money USING (record_id)
JOIN release_dates USING (record_id)
JOIN running_times USING (record_id)
