SELECT keyword, id, 'posts_' || keyword || '_' || community AS topic, title, "timestamp",
    num_comments
FROM (SELECT *, unnest(keywords) AS keyword FROM posts) AS due
WHERE NOT EXISTS (FROM messages AS sent WHERE sent.keyword = due.keyword AND sent.id = due.id)
