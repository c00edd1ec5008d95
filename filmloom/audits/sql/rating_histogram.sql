WITH numbers AS (SELECT rating FROM film_ratings WHERE NOT isnan(rating)),
span AS (
    SELECT
        if(min(rating) = max(rating), 0.5, 0) AS margin,
        min(rating) - margin AS lo,
        max(rating) + margin AS hi
    FROM numbers
    HAVING count(*) > 0
),
bins AS (SELECT lo, hi, unnest(range(10))::INT AS bin_no FROM span)
SELECT
    bin_no,
    lo + bin_no * (hi - lo) / 10 AS bin_start,
    lo + (bin_no + 1) * (hi - lo) / 10 AS bin_end,
    (SELECT count(*) FROM numbers WHERE least(floor(10 * (rating - lo) / (hi - lo)), 9) = bin_no)
        AS rating_count
FROM bins
