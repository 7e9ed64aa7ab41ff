SELECT p.id, count(*) AS comments, count(DISTINCT nullif(c.author, 'None')) AS commenters,
    p.sentiment AS title_sentiment, avg(c.sentiment) AS comment_sentiment,
    count(*) FILTER (c.sentiment * p.sentiment < 0) AS opposing
FROM posts AS p JOIN comments AS c ON c.post_id = p.id
GROUP BY p.id, p.sentiment
