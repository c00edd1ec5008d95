-- uses: money_amounts
SELECT record_no, raw_text, amount_text, dollars AS box_office
FROM money_amounts
WHERE upload_no IS NULL AND field_name = 'box_office'
