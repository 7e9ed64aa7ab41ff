WITH firsts AS (
    SELECT community, count(*) OVER (PARTITION BY id) AS seen,
        floor((floor(epoch(fetched_at)) - floor(created_utc)) / 60) AS delay
    FROM post_listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, run_id) = 1
)
SELECT community, count(*) AS posts, avg(seen) AS sightings_per_post,
    quantile_cont(delay, 0.25) AS q1_minutes,
    quantile_cont(delay, 0.5) AS median_minutes,
    quantile_cont(delay, 0.75) AS q3_minutes
FROM firsts
GROUP BY community
