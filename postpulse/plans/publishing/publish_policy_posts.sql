SELECT 'policy' AS topic, policy_key AS msg_key, id, title, "timestamp", month_key, policy_key
FROM (SELECT *, unnest(policies) AS policy_key FROM listings)
