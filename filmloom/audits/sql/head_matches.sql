-- uses: match_previews
SELECT row_number() OVER (ORDER BY record_no, row_no)::INT AS place, *
FROM match_previews
QUALIFY place <= 5
