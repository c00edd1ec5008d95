-- uses: running_times
SELECT record_no, raw_text, hour_value, minute_value, running_time
FROM running_times
WHERE upload_no IS NULL
