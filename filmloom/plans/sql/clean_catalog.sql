-- uses: typed_catalog
SELECT * EXCLUDE (upload_no) FROM typed_catalog WHERE upload_no IS NULL AND adult = 'False'
