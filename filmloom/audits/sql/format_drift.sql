-- uses: judged_texts
WITH coverage AS (
    SELECT
        upload_no,
        field_name,
        count(raw_text) AS text_count,
        count(*) FILTER (known) AS known_count,
        100 * known_count > 95 * text_count AS covered
    FROM judged_texts
    WHERE upload_no IS NOT NULL
    GROUP BY upload_no, field_name
),
shapes AS (
    SELECT
        upload_no,
        field_name,
        raw_text.regexp_replace('[A-Za-z]+', 'a', 'g').regexp_replace('[0-9]+', '9', 'g') AS shape,
        count(*) AS n
    FROM judged_texts
    WHERE raw_text IS NOT NULL AND NOT known
    GROUP BY upload_no, field_name, shape
    QUALIFY row_number() OVER (PARTITION BY upload_no, field_name ORDER BY n DESC, shape) = 1
)
SELECT coverage.*, shape AS top_shape, coalesce(n, 0) AS top_shape_count
FROM coverage LEFT JOIN shapes USING (upload_no, field_name)
