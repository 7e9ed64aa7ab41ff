SELECT p.keyword, c.post_id, c.id AS comment_id, min(c.created_utc - p.created_utc) AS delay_seconds
FROM messages AS p JOIN comment_versions AS c ON c.post_id = p.id
WHERE c.id IS NOT NULL AND c.created_utc - p.created_utc BETWEEN 0 AND 3600
GROUP BY ALL
