SELECT keyword, date,
    CASE WHEN min(appended_at) >= TIMESTAMP '2024-11-10' THEN 'added'
         WHEN max(appended_at) < TIMESTAMP '2024-11-10' THEN 'kept' ELSE 'recomputed' END AS status,
    count(*) AS number_of_posts, coalesce(sum(num_comments), 0)::BIGINT AS total_comments,
    median(sentiment) AS median_sentiment
FROM scored
WHERE "timestamp" > TIMESTAMP '2024-01-01'
GROUP BY keyword, date
