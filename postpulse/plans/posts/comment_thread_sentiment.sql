WITH RECURSIVE thread AS (
    SELECT id AS root_id, post_id, parent_id IS NOT NULL AS orphan, sentiment AS root_sentiment,
        id, sentiment, 0 AS depth
    FROM comments
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM comments)
    UNION ALL
    SELECT root_id, thread.post_id, orphan, root_sentiment, reply.id, reply.sentiment, depth + 1
    FROM thread JOIN comments AS reply ON reply.parent_id = thread.id
)
SELECT root_id, post_id, orphan, count(*) AS comments, max(depth) AS max_depth, root_sentiment,
    avg(sentiment) FILTER (depth > 0) AS reply_sentiment
FROM thread
GROUP BY root_id, post_id, orphan, root_sentiment
