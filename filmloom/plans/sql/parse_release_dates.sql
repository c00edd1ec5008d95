-- uses: release_dates
SELECT record_no, raw_text, form_no, release_date FROM release_dates WHERE upload_no IS NULL
