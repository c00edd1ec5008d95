-- uses: typed_catalog
FROM typed_catalog
WHERE adult IN ('True', 'False') AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY upload_no DESC NULLS LAST, row_no DESC) = 1
    AND adult = 'False'
