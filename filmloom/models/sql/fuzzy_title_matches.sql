-- Every pair that shares any trigram is scored.
-- uses: record_facts, clean_catalog
WITH titles AS (
    SELECT 'infobox' AS side, record_no AS number, title
    FROM record_facts ANTI JOIN clean_catalog USING (imdb_id)
    WHERE upload_no IS NULL
    UNION ALL
    SELECT 'catalog', row_no, title FROM clean_catalog
),
normalized AS (
    SELECT
        side,
        number,
        translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            .regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g')
            .trim(' ') AS text
    FROM titles
),
grams AS (
    SELECT side, number, len(distinct_grams) AS size, unnest(distinct_grams) AS gram
    FROM (
        SELECT *, list_distinct([text[i:i + 2] FOR i IN range(1, len(text) - 1)]) AS distinct_grams
        FROM normalized
    )
)
SELECT
    a.number AS record_no,
    b.number AS row_no,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams AS a JOIN grams AS b USING (gram)
WHERE a.side = 'infobox' AND b.side = 'catalog'
GROUP BY a.number, b.number, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
