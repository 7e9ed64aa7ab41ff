SELECT author, count(*) AS posts, count(DISTINCT community) AS communities,
    count(DISTINCT created::DATE) AS active_days,
    first(community ORDER BY posts_there DESC, community) AS top_community,
    count(*) FILTER ('velmor' IN keywords) AS velmor_posts,
    count(*) FILTER ('drask' IN keywords) AS drask_posts,
    avg(sentiment) FILTER ('velmor' IN keywords) AS velmor_sentiment,
    avg(sentiment) FILTER ('drask' IN keywords) AS drask_sentiment
FROM (SELECT *, count(*) OVER (PARTITION BY author, community) AS posts_there FROM posts)
WHERE author IS NOT NULL
GROUP BY author
