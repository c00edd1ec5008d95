-- The cells that remain once synonyms are merged.
-- uses: record_cells
WITH synonyms (target, sources) AS (
    VALUES
        ('Composer(s)', ['Theme music composer', 'Music by']),
        ('Country', ['Country of origin']),
        ('Director', ['Directed by']),
        ('Distributor', ['Distributed by']),
        ('Editor(s)', ['Edited by']),
        ('Producer(s)', ['Producer', 'Produced by']),
        ('Production company(s)', ['Productioncompany ', 'Productioncompanies ']),
        ('Release date', ['Released', 'Release Date', 'Original release']),
        ('Running time', ['Length']),
        (
            'Writer(s)',
            ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by']
        )
)
SELECT
    record_id,
    upload_no,
    record_no,
    coalesce(target, cell.key_name) AS key_name,
    cell.key_name AS source_key,
    kind,
    texts
FROM record_cells AS cell LEFT JOIN synonyms ON list_contains(sources, cell.key_name)
QUALIFY row_number() OVER (
    PARTITION BY record_id, coalesce(target, cell.key_name)
    ORDER BY list_position(sources, cell.key_name) NULLS LAST
) = 1
