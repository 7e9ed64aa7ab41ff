SELECT message_id, community, keyword, id, title, "timestamp", created_utc, author, score,
    num_comments, selftext, month_key, coalesce(title, '') AS combined_text, sentiment
FROM scored
