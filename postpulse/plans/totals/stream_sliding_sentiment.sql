SELECT keyword, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS messages,
    count(*) FILTER (sentiment < 0) AS negative_messages, avg(sentiment) AS mean_sentiment
FROM (
    SELECT keyword, sentiment,
        time_bucket(INTERVAL 6 HOUR, "timestamp") - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM scored WHERE "timestamp" IS NOT NULL
)
GROUP BY keyword, window_start
