-- The keys of each film once titles are folded, synonyms merged and the id is set.
-- uses: first_records, unified_cells, title_keys
SELECT
    cell.record_no,
    CASE WHEN cell.key_name IN (FROM title_keys) THEN 'alt_titles' ELSE cell.key_name END
        AS key_name,
    bool_or(kind <> 'null' OR cell.key_name IN (FROM title_keys)) AS filled
FROM unified_cells AS cell SEMI JOIN first_records USING (record_id)
WHERE cell.key_name <> 'imdb_id'
GROUP BY 1, 2
UNION ALL
SELECT record_no, 'imdb_id', imdb_id IS NOT NULL FROM first_records
