SELECT id, run_id, fetched_at,
    (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER post)) / 3600e6 AS hours,
    score::BIGINT - lag(score) OVER post AS score_gain,
    num_comments::BIGINT - lag(num_comments) OVER post AS comment_gain,
    comment_gain / nullif(hours, 0) AS comments_per_hour,
    author IS NULL AND lag(author) OVER post IS NOT NULL AS author_deleted
FROM (SELECT DISTINCT * FROM post_listings)
WINDOW post AS (PARTITION BY id ORDER BY fetched_at, run_id)
QUALIFY row_number() OVER post > 1
