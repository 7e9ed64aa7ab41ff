SELECT title, num_comments
FROM messages
