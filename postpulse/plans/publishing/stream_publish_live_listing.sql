SELECT 'posts_' || keyword || '_' || community AS topic, keyword AS msg_key, id, title, "timestamp",
    coalesce(author, 'None') AS author, num_comments, month_key
FROM (SELECT *, unnest(keywords) AS keyword FROM listings)
