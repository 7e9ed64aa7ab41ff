WITH polar AS (
    SELECT *, count(*) FILTER (sentiment > 0) OVER (
        PARTITION BY topic, partition_no ORDER BY appended_at, message_id) AS streak
    FROM scored
)
SELECT message_id, topic, partition_no, appended_at,
    first(message_id) OVER so_far AS first_message_id, avg(sentiment) OVER so_far AS mean_sentiment
FROM polar
WHERE sentiment < 0
WINDOW so_far AS (PARTITION BY topic, partition_no, streak ORDER BY appended_at, message_id)
QUALIFY row_number() OVER so_far = 5
