-- uses: typed_catalog
WITH RECURSIVE listings AS (
    SELECT DISTINCT id, imdb_id FROM typed_catalog WHERE adult = 'False' AND id IS NOT NULL
),
reachable (id, other) AS (
    SELECT id, id FROM listings
    UNION
    SELECT reachable.id, far.id
    FROM reachable
    JOIN listings AS near ON near.id = reachable.other
    JOIN listings AS far ON far.imdb_id = near.imdb_id
),
members AS (SELECT id, min(other) AS cluster_id FROM reachable GROUP BY id),
clusters AS (
    SELECT cluster_id, count(DISTINCT id) AS id_count, count(DISTINCT imdb_id) AS imdb_id_count
    FROM members JOIN listings USING (id)
    GROUP BY cluster_id
)
FROM members JOIN clusters USING (cluster_id)
