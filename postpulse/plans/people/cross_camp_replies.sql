WITH leans AS (
    SELECT author, sum(sentiment * (list_contains(keywords, 'velmor')::INT
        - list_contains(keywords, 'drask')::INT)) AS lean
    FROM posts GROUP BY author
), camps AS (
    SELECT author, CASE WHEN lean > 1e-9 THEN 'velmor' WHEN lean < -1e-9 THEN 'drask' END AS camp
    FROM leans
), answers AS (
    SELECT c.author AS src, if(c.parent_id IS NULL, p.author, parent.author) AS dst, c.sentiment
    FROM comments c
    LEFT JOIN comments parent ON parent.id = c.parent_id
    LEFT JOIN posts p ON p.id = c.post_id
)
SELECT coalesce(a.camp, 'neither') AS from_camp, coalesce(b.camp, 'neither') AS to_camp,
    count(*) AS replies, replies / sum(replies) OVER (PARTITION BY from_camp) AS share,
    avg(sentiment) AS mean_sentiment
FROM answers LEFT JOIN camps a ON a.author = src LEFT JOIN camps b ON b.author = dst
WHERE src != dst AND src != 'None' AND dst != 'None'
GROUP BY from_camp, to_camp
