-- The date in each release date text.
-- uses: free_texts
WITH forms AS (
    SELECT
        *,
        regexp_replace(raw_text, '[\t\v\f\r\x85\pZ]', ' ', 'g') AS spaced,
        'January|February|March|April|May|June|July|August|September|October|November|December'
            AS months,
        [
            '(' || months || ')\s[123]\d,\s\d{4}',
            '\d{4}.[01]\d.[123]\d',
            '(' || months || ')\s\d{4}',
            '\d{4}'
        ] AS patterns
    FROM free_texts
    WHERE field_name = 'release_date'
),
found AS (
    SELECT *, regexp_extract(spaced, array_to_string(patterns, '|')) AS hit FROM forms
)
SELECT
    record_id,
    upload_no,
    record_no,
    field_name,
    raw_text,
    list_position(list_transform(patterns, lambda p: regexp_full_match(hit, p)), true) AS form_no,
    CASE WHEN regexp_extract(hit, '\d{4}') <> '0000' THEN CASE form_no
        WHEN 1 THEN try_strptime(hit, '%B %d, %Y')
        WHEN 2 THEN try_strptime(concat_ws('-', hit[1:4], hit[6:7], hit[9:10]), '%Y-%m-%d')
        WHEN 3 THEN try_strptime(hit, '%B %Y')
        WHEN 4 THEN try_strptime(hit, '%Y')
    END END::DATE AS release_date
FROM found
