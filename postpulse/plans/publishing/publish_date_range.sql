SELECT 'posts_' || keyword || '_' || community AS topic, keyword AS candidate_key, id, title,
    "timestamp"
FROM (SELECT *, unnest(keywords) AS keyword FROM listings)
WHERE created_utc BETWEEN epoch(TIMESTAMP '2024-08-01') AND epoch(TIMESTAMP '2024-12-02')
