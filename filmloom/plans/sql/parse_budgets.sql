-- uses: money_amounts
SELECT record_no, raw_text, amount_text, dollars AS budget
FROM money_amounts
WHERE upload_no IS NULL AND field_name = 'budget'
