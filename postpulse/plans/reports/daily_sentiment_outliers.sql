WITH boxed AS (
    SELECT *, quantile_cont(sentiment, 0.25) OVER day AS q1,
        quantile_cont(sentiment, 0.75) OVER day AS q3
    FROM scored
    WHERE "timestamp" > TIMESTAMP '2024-01-01'
    WINDOW day AS (PARTITION BY topic, date)
)
SELECT message_id, topic, date, id, sentiment, if(sentiment < q1, 'low', 'high') AS side
FROM boxed
WHERE sentiment NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
