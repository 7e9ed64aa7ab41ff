SELECT community, keyword,
    count(*) FILTER (date < DATE '2024-11-05') AS mentions_before,
    count(*) FILTER (date >= DATE '2024-11-05') AS mentions_after,
    avg(sentiment) FILTER (date < DATE '2024-11-05') AS sentiment_before,
    avg(sentiment) FILTER (date >= DATE '2024-11-05') AS sentiment_after,
    sentiment_after - sentiment_before AS shift
FROM mentions
WHERE date BETWEEN DATE '2024-10-22' AND DATE '2024-11-18'
GROUP BY community, keyword
