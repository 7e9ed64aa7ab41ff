SELECT community, count(id) AS posts_scanned, count(*) FILTER (len(keywords) > 0) AS posts_matched,
    coalesce(sum(len(keywords)), 0)::BIGINT AS messages_sent, max(fetched_at) AS last_fetched_at
FROM communities LEFT JOIN listings USING (community)
GROUP BY community
