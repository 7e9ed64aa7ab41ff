SELECT topic, keyword, community, count(*) AS messages, count(DISTINCT partition_no) AS partitions,
    min(appended_at) AS first_at, max(appended_at) AS last_at,
    coalesce(community IN (SELECT community FROM communities), false) AS tracked,
    count(*) OVER (PARTITION BY lower(topic)) - 1 AS case_variants
FROM messages
GROUP BY topic, keyword, community
