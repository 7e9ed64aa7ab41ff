SELECT keyword, id, message_id, community, "timestamp", num_comments, sentiment
FROM scored
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY keyword, id ORDER BY appended_at, message_id) = 1
