SELECT member.key AS field,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
         WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(member.type) END AS json_type,
    field IN ('id', 'title', 'timestamp', 'created_utc', 'author', 'score', 'num_comments',
        'selftext', 'month_key') AS declared,
    count(*) AS messages, min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM messages, LATERAL json_each(body) AS member
GROUP BY 1, 2
