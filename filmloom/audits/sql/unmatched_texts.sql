-- uses: judged_texts, first_records
SELECT record_no, field_name, raw_text
FROM judged_texts SEMI JOIN first_records USING (record_id)
WHERE raw_text IS NOT NULL AND NOT known
