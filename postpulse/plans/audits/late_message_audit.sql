WITH lagging AS (
    SELECT topic, date_diff('second', "timestamp",
        max("timestamp") OVER (PARTITION BY topic ORDER BY appended_at, message_id)) AS lag
    FROM messages
)
SELECT topic, count(*) AS messages, count(*) - count(lag) AS no_time,
    count(*) FILTER (lag > 600) AS late_10_minutes, count(*) FILTER (lag > 86400) AS late_1_day,
    count(*) FILTER (lag > 604800) AS late_7_days, max(lag) AS max_lag_seconds
FROM lagging
GROUP BY topic
