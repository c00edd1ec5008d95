-- uses: reconciled_pairs
SELECT * EXCLUDE (row_no) FROM reconciled_pairs
