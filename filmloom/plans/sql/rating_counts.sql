-- uses: counts_per_load
SELECT * EXCLUDE (upload_no) FROM counts_per_load WHERE upload_no IS NULL
