SELECT date, count(*) FILTER (keyword = 'velmor') AS velmor_mentions,
    count(*) FILTER (keyword = 'drask') AS drask_mentions,
    velmor_mentions / count(*) AS velmor_share,
    avg(sentiment) FILTER (keyword = 'velmor') AS velmor_sentiment,
    avg(sentiment) FILTER (keyword = 'drask') AS drask_sentiment,
    velmor_sentiment - drask_sentiment AS sentiment_gap
FROM mentions
WHERE keyword IN ('velmor', 'drask') AND "timestamp" > TIMESTAMP '2024-01-01'
GROUP BY date
