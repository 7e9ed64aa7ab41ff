WITH grouped AS (
    SELECT coalesce(grp, 'other') AS grp, community, keyword, num_comments, sentiment
    FROM scored LEFT JOIN communities USING (community)
)
SELECT level, grp, community, keyword, count(*) AS messages,
    coalesce(sum(num_comments), 0)::BIGINT AS total_comments, avg(sentiment) AS mean_sentiment
FROM (
    SELECT 'community' AS level, * FROM grouped
    UNION ALL BY NAME SELECT 'group' AS level, * EXCLUDE (community) FROM grouped
    UNION ALL BY NAME SELECT 'all' AS level, * EXCLUDE (community, grp) FROM grouped
)
GROUP BY level, grp, community, keyword
