-- uses: record_facts, typed_catalog
WITH ids AS (
    SELECT 'infobox' AS source_name, upload_no AS sent_in, imdb_id AS id
    FROM record_facts
    WHERE verdict = 'film'
    UNION
    SELECT 'catalog', upload_no, id::VARCHAR FROM typed_catalog WHERE adult = 'False'
),
uploads AS (
    SELECT 'infobox' AS source_name, upload_no FROM infobox_uploads
    UNION
    SELECT 'catalog', upload_no FROM catalog_uploads
),
standing AS (
    SELECT
        source_name,
        upload_no,
        id,
        bool_or(sent_in IS NULL OR sent_in < upload_no) AS known,
        bool_or(sent_in IS NOT DISTINCT FROM upload_no) AS sent
    FROM uploads LEFT JOIN ids USING (source_name)
    GROUP BY source_name, upload_no, id
)
SELECT
    source_name,
    upload_no,
    count(id) FILTER (known) AS known_ids,
    count(id) FILTER (sent) AS sent_ids,
    count(id) FILTER (sent AND NOT known) AS new_ids,
    count(id) FILTER (known AND NOT sent) AS lost_ids,
    CASE WHEN lost_ids = 0 THEN 'replace' WHEN new_ids = sent_ids THEN 'append' ELSE 'merge' END
        AS advice
FROM standing
GROUP BY source_name, upload_no
