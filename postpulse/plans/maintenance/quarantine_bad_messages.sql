SELECT message_id, topic,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
         WHEN body IS NULL THEN 'malformed'
         WHEN id IS NULL THEN 'no_id'
         WHEN title IS NULL THEN 'no_title'
         WHEN "timestamp" IS NULL THEN 'bad_timestamp' END AS reason,
    octet_length(msg_value)::INT AS value_bytes
FROM messages
WHERE reason IS NOT NULL
