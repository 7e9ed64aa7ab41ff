SELECT 'posts_' || keyword || '_' || community AS topic, keyword AS msg_key, id, title, selftext,
    "timestamp", created_utc, coalesce(author, 'None') AS author, score, num_comments, month_key,
    keyword AS candidate_key
FROM (SELECT *, unnest(keywords) AS keyword FROM listings)
