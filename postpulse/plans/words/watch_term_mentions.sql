SELECT term, month_key, count(*) AS posts, count(DISTINCT community) AS communities,
    avg(sentiment) AS mean_sentiment
FROM posts JOIN watch_terms ON contains(lower(title), term)
GROUP BY term, month_key
