SELECT message_id, body ->> 'policy_key' AS policy_key, title,
    'Policy Post: ' || title || ' discusses ' || policy_key AS line
FROM feed
WHERE topic = 'policy' AND line IS NOT NULL
