-- uses: typed_catalog
WITH versions AS (
    SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (upload_no, row_no)))) AS content
    FROM typed_catalog
    WHERE adult = 'False' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, upload_no ORDER BY row_no DESC) = 1
),
paired AS (
    SELECT *, lag(content) OVER (PARTITION BY id ORDER BY upload_no NULLS FIRST) AS earlier
    FROM versions LEFT JOIN upload_log USING (upload_no)
),
compared AS (
    SELECT
        *,
        list_sort(list_filter(
            json_keys(content),
            lambda name: earlier IS NOT NULL
                AND (content ->> name) IS DISTINCT FROM (earlier ->> name)
        )) AS changed_columns
    FROM paired
)
SELECT
    id,
    (row_number() OVER in_order)::INT AS version_no,
    upload_no, changed_columns, title, budget, revenue, vote_count,
    received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to,
    lead(id) OVER in_order IS NULL AS is_current
FROM compared
WHERE earlier IS NULL OR len(changed_columns) > 0
WINDOW in_order AS (PARTITION BY id ORDER BY upload_no NULLS FIRST)
