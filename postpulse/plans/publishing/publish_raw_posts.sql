SELECT 'raw' AS topic, id, title, "timestamp", coalesce(author, 'None') AS author, month_key
FROM listings
