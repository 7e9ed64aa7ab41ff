WITH checked AS (
    SELECT topic, count(*) OVER (PARTITION BY topic) AS of_topic, CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'malformed'
        WHEN id IS NULL THEN 'no_id'
        WHEN title IS NULL THEN 'no_title'
        WHEN "timestamp" IS NULL THEN 'bad_timestamp' END AS reason
    FROM messages
)
SELECT topic, reason, count(*) AS messages, count(*) / max(of_topic) AS share_of_topic
FROM checked
WHERE reason IS NOT NULL
GROUP BY topic, reason
