-- One reconciled row per kaggle_id.
-- uses: reconciled_pairs
FROM reconciled_pairs
WHERE imdb_id IS NOT NULL AND kaggle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kaggle_id ORDER BY row_no) = 1
