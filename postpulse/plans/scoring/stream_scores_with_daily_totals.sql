SELECT keyword, date, count(*) AS number_of_posts, sum(num_comments)::BIGINT AS total_comments,
    count(*) AS scored_rows, sum(sentiment) AS total_sentiment
FROM scored
GROUP BY keyword, date
