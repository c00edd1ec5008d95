-- The minutes in each running time text.
-- uses: free_texts
WITH found AS (
    SELECT
        *,
        regexp_replace(raw_text, '[\t-\r\x85\pZ]', ' ', 'g') AS spaced,
        regexp_extract(spaced, '(\d+) *ho?u?r?s? *(\d*)|(\d+) *m', ['h', 'hm', 'm']) AS parts
    FROM free_texts
    WHERE field_name = 'running_time'
)
SELECT
    record_id,
    upload_no,
    record_no,
    field_name,
    raw_text,
    TRY_CAST(parts.h AS DOUBLE) AS hour_value,
    coalesce(TRY_CAST(parts.hm AS DOUBLE), TRY_CAST(parts.m AS DOUBLE)) AS minute_value,
    CASE WHEN kind <> 'null' THEN 60 * coalesce(hour_value, 0) + coalesce(minute_value, 0) END
        AS running_time,
    regexp_matches(spaced, '^\d* *[mM]') AS known
FROM found
