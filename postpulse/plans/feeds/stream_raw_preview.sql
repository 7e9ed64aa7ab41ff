SELECT message_id, substr(title, 1, 10) AS title_start, month_key,
    'Raw Post: ' || title_start || ' on ' || month_key AS line
FROM feed
WHERE topic = 'raw' AND line IS NOT NULL
