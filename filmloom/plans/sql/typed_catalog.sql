-- The rows of every load that can be typed, whatever their adult flag.
-- uses: catalog_texts, catalog_fields
WITH typed AS (
    SELECT
        upload_no,
        row_no,
        max(bare) FILTER (readable AND column_name = 'budget')::BIGINT AS budget,
        max(bare) FILTER (readable AND column_name = 'id')::BIGINT AS id,
        max(bare) FILTER (readable AND column_name = 'popularity')::DOUBLE AS popularity,
        max(bare) FILTER (readable AND column_name = 'release_date')::DATE AS release_date,
        max(bare) FILTER (readable AND column_name = 'revenue')::DOUBLE AS revenue,
        max(bare) FILTER (readable AND column_name = 'runtime')::DOUBLE AS runtime,
        max(bare) FILTER (readable AND column_name = 'vote_average')::DOUBLE AS vote_average,
        max(bare) FILTER (readable AND column_name = 'vote_count')::BIGINT AS vote_count
    FROM catalog_fields
    GROUP BY upload_no, row_no
    HAVING bool_and(readable OR column_name NOT IN ('budget', 'id', 'popularity', 'release_date'))
)
SELECT
    texts.* REPLACE (
        typed.budget AS budget,
        typed.id AS id,
        typed.popularity AS popularity,
        typed.release_date AS release_date,
        typed.revenue AS revenue,
        typed.runtime AS runtime,
        'True' AS video,
        typed.vote_average AS vote_average,
        typed.vote_count AS vote_count
    )
FROM catalog_texts AS texts
JOIN typed ON texts.row_no = typed.row_no AND texts.upload_no IS NOT DISTINCT FROM typed.upload_no
WHERE typed.budget IS NOT NULL
