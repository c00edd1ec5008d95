-- uses: free_texts, first_records
SELECT record_no, key_name, kind, item_count::INT AS item_count, raw_text AS flat_text
FROM free_texts SEMI JOIN first_records USING (record_id)
WHERE kind IN ('list', 'other')
