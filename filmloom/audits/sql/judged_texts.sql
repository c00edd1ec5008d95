-- Four rows per record: whether each free text has a known format, and whether it gives a value.
-- uses: money_amounts, release_dates, running_times
SELECT record_id, upload_no, record_no, field_name, raw_text, known, dollars IS NOT NULL AS parsed
FROM money_amounts
UNION ALL
SELECT
    record_id, upload_no, record_no, field_name, raw_text,
    form_no IS NOT NULL, release_date IS NOT NULL
FROM release_dates
UNION ALL
SELECT record_id, upload_no, record_no, field_name, raw_text, known, running_time > 0
FROM running_times
