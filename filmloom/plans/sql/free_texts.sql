-- Four rows per record: the text of each free-text field.
-- uses: all_records, unified_cells
WITH wanted AS (
    SELECT
        record_id,
        upload_no,
        record_no,
        unnest(['box_office', 'budget', 'release_date', 'running_time']) AS field_name,
        unnest(['Box office', 'Budget', 'Release date', 'Running time']) AS key_name
    FROM all_records
)
SELECT
    wanted.*,
    kind,
    len(texts) AS item_count,
    CASE WHEN texts IS NOT NULL THEN coalesce(array_to_string(texts, ' '), '') END AS raw_text
FROM wanted LEFT JOIN unified_cells USING (record_id, key_name)
