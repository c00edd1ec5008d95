-- uses: match_previews
FROM match_previews ORDER BY md5('42:' || row_no), row_no LIMIT 5
