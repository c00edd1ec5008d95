-- uses: record_facts
SELECT record_no, verdict, len(present)::INT AS key_count FROM record_facts WHERE upload_no IS NULL
