-- The amount in each money text. There is no lookahead here, so every candidate is listed with the
-- scale word after it, and a grouped one then gives its last group back to that word.
-- uses: free_texts
WITH cleaned AS (
    SELECT
        *,
        regexp_replace(raw_text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g') AS collapsed,
        CASE field_name
            WHEN 'budget' THEN regexp_replace(collapsed, '\[\d+\][\t-\r\x85\pZ]*', '', 'g')
            ELSE collapsed
        END AS searched,
        '[\t-\r\x85\pZ]' AS blank,
        '\$' || blank || '*\d+\.?\d*' || blank || '*[mb]illi?on' AS worded,
        '\$' || blank || '*\d{1,3}(?:[,.]\d{3})+' AS grouped,
        blank || '[mb]illi?on' AS scale_word,
        unnest(['', '(?i)']) AS flags
    FROM free_texts
    WHERE field_name IN ('box_office', 'budget')
),
found AS (
    SELECT
        *,
        regexp_extract_all(searched, flags || worded || '|' || grouped || '(' || scale_word || ')?')
            .list_transform(lambda c: CASE
                WHEN regexp_full_match(c, flags || worded) THEN c
                ELSE regexp_replace(c, flags || '[,.]\d{3}' || scale_word, '')
            END)
            .list_filter(lambda c: regexp_full_match(c, flags || worded || '|' || grouped))[1]
            AS amount_text
    FROM cleaned
)
SELECT
    record_id,
    upload_no,
    record_no,
    field_name,
    raw_text,
    amount_text,
    TRY_CAST(replace(regexp_extract(amount_text, '\d[\d.,]*'), ',', '') AS DOUBLE) * CASE
        WHEN amount_text ILIKE '%mill%' THEN 1e6
        WHEN amount_text ILIKE '%bill%' THEN 1e9
        ELSE 1
    END AS dollars,
    bool_or(flags = '(?i)' AND amount_text IS NOT NULL) OVER (PARTITION BY record_id, field_name)
        AS known
FROM found
QUALIFY (flags = '(?i)') = (field_name = 'budget')
