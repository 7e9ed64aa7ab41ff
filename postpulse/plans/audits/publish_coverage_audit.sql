SELECT coalesce(due.community, mentions.community) AS community, keyword,
    count(due.id) AS listed,
    count(*) FILTER (due.id = mentions.id) AS sent,
    count(*) - listed AS unlisted,
    sent / nullif(listed, 0) AS coverage
FROM (SELECT id, community, unnest(keywords) AS keyword FROM posts) AS due
FULL JOIN mentions USING (keyword, id)
GROUP BY 1, 2
