-- The catalogue rows of every load, with null for each missing field.
SELECT
    upload_no,
    row_no,
    CASE
        WHEN COLUMNS(* EXCLUDE (upload_no, row_no)) NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', '<NA>', '#NA', '#N/A',
            '#N/A N/A', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN COLUMNS(* EXCLUDE (upload_no, row_no))
    END
FROM (FROM film_catalog UNION ALL BY NAME FROM catalog_uploads)
