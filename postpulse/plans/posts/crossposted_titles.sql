WITH keyed AS (
    SELECT *, array_to_string(title_words, ' ') AS title_key,
        first(id) OVER earliest AS first_id, first(community) OVER earliest AS first_community
    FROM posts
    WHERE len(title_words) > 0
    WINDOW earliest AS (PARTITION BY title_words ORDER BY created_utc, id)
)
SELECT title_key, count(*) AS posts, count(DISTINCT community) AS communities, first_id,
    first_community,
    min(created_utc) FILTER (community <> first_community) - min(created_utc) AS seconds_to_spread,
    coalesce(sum(num_comments), 0)::BIGINT AS total_comments
FROM keyed
GROUP BY title_key, first_id, first_community
HAVING count(DISTINCT community) >= 2
