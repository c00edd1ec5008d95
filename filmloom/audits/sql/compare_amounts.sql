-- uses: paired_amounts
WITH binned AS (
    SELECT
        field_name,
        CASE field_name WHEN 'runtime' THEN 10 WHEN 'budget' THEN 1e7 ELSE 5e7 END AS width,
        [
            coalesce(
                TRY_CAST(floor(coalesce(amount, 0) / width) AS BIGINT),
                if(amount > 0, 9223372036854775807, -9223372036854775808)::BIGINT
            )
            FOR amount IN [infobox_value, catalog_value]
        ] AS bins
    FROM paired_amounts
    WHERE field_name <> 'revenue' OR infobox_value < 1e9
)
SELECT
    field_name AS measure_name,
    bins[1] AS infobox_bin,
    bins[2] AS catalog_bin,
    count(*) AS pair_count
FROM binned
GROUP BY ALL
