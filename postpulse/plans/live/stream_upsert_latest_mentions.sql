SELECT keyword, id, message_id, community, author, score, num_comments, sentiment, versions
FROM mentions
JOIN (SELECT keyword, id, count(*) AS versions FROM messages GROUP BY ALL) USING (keyword, id)
