SELECT candidate_key, count(*) AS messages
FROM messages
GROUP BY candidate_key
