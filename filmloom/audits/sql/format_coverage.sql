-- uses: judged_texts, first_records
SELECT
    field_name,
    count(raw_text) AS text_count,
    count(*) FILTER (known) AS known_count,
    count(*) FILTER (parsed) AS parsed_count,
    known_count / nullif(text_count, 0) AS known_share,
    100 * known_count > 95 * text_count AS covered
FROM (SELECT unnest(['box_office', 'budget', 'release_date', 'running_time']) AS field_name)
LEFT JOIN (FROM judged_texts SEMI JOIN first_records USING (record_id)) USING (field_name)
GROUP BY field_name
