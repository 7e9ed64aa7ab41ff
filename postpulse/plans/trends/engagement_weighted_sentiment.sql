SELECT keyword, date_trunc('week', date)::DATE AS week_start,
    count(*) FILTER (sentiment > 0) AS positive, count(*) FILTER (sentiment = 0) AS neutral,
    count(*) FILTER (sentiment < 0) AS negative, avg(sentiment) AS mean_sentiment,
    sum(sentiment * score) FILTER (score > 0) / sum(score) FILTER (score > 0) AS score_weighted,
    sum(sentiment * num_comments) FILTER (num_comments > 0)
        / sum(num_comments) FILTER (num_comments > 0) AS comment_weighted
FROM mentions
WHERE date IS NOT NULL
GROUP BY keyword, week_start
