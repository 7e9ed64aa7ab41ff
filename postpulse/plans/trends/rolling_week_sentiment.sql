WITH counted AS (
    SELECT topic, date, sentiment FROM scored WHERE "timestamp" > TIMESTAMP '2024-01-01'
), calendar AS (
    SELECT topic, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM counted GROUP BY topic
)
SELECT c.topic, c.date, count(*) FILTER (m.date = c.date) AS day_messages,
    count(m.date) AS week_messages, avg(sentiment) AS week_sentiment
FROM calendar AS c
LEFT JOIN counted AS m ON m.topic = c.topic AND m.date BETWEEN c.date - 6 AND c.date
GROUP BY c.topic, c.date
