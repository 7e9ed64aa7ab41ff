WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY month_key, keyword) AS candidate_posts
    FROM (SELECT *, unnest(keywords) AS keyword FROM posts)
)
SELECT month_key, keyword, policy_key, count(*) AS posts, avg(sentiment) AS mean_sentiment,
    coalesce(sum(num_comments), 0)::BIGINT AS total_comments,
    count(*) / candidate_posts AS share_of_candidate
FROM (SELECT *, unnest(policies) AS policy_key FROM named)
GROUP BY month_key, keyword, policy_key, candidate_posts
