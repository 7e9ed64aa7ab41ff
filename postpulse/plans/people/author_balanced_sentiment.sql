WITH weighted AS (
    SELECT keyword, date_trunc('week', date)::DATE AS week_start, author, sentiment,
        count(*) OVER (PARTITION BY keyword, date_trunc('week', date), author) AS own
    FROM mentions
    WHERE date IS NOT NULL AND author != 'None'
)
SELECT keyword, week_start, count(*) AS mentions, count(DISTINCT author) AS authors,
    max(own) / count(*) AS top_author_share, avg(sentiment) AS mean_sentiment,
    sum(sentiment / own) / authors AS balanced_sentiment
FROM weighted
GROUP BY keyword, week_start
