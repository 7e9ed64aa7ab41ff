WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY topic, id ORDER BY appended_at DESC, message_id DESC) AS from_last
    FROM scored WHERE id IS NOT NULL
)
SELECT topic, count(*) AS messages, count(DISTINCT id) AS posts, max(from_last) AS max_copies,
    coalesce(sum(num_comments), 0)::BIGINT AS comments_all,
    coalesce(sum(num_comments) FILTER (from_last = 1), 0)::BIGINT AS comments_once,
    avg(sentiment) AS sentiment_all, avg(sentiment) FILTER (from_last = 1) AS sentiment_once
FROM numbered
GROUP BY topic
