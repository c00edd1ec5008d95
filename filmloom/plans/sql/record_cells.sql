-- One row per key of each record.
-- uses: all_records
SELECT
    record_id,
    upload_no,
    record_no,
    entry.key AS key_name,
    entry.type AS json_kind,
    CASE
        WHEN json_kind = 'NULL' THEN 'null'
        WHEN json_kind = 'VARCHAR' THEN 'string'
        WHEN json_kind = 'ARRAY' AND json_type(entry.value, '$[*]') <@ ['VARCHAR'] THEN 'list'
        ELSE 'other'
    END AS kind,
    CASE kind
        WHEN 'string' THEN [json_extract_string(entry.value, '$')]
        WHEN 'list' THEN json_extract_string(entry.value, '$[*]')
    END AS texts
FROM all_records, json_each(body) AS entry
