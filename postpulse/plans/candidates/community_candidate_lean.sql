SELECT * EXCLUDE (error), CASE WHEN error >= 1e-9 THEN gap / error END AS t_value
FROM (
    SELECT community, count(*) FILTER (keywords = ['velmor']) AS velmor_posts,
        count(*) FILTER (keywords = ['drask']) AS drask_posts,
        avg(sentiment) FILTER (keywords = ['velmor']) AS velmor_sentiment,
        avg(sentiment) FILTER (keywords = ['drask']) AS drask_sentiment,
        velmor_sentiment - drask_sentiment AS gap,
        sqrt(var_samp(sentiment) FILTER (keywords = ['velmor']) / velmor_posts
            + var_samp(sentiment) FILTER (keywords = ['drask']) / drask_posts) AS error
    FROM posts
    WHERE len(keywords) = 1
    GROUP BY community
)
