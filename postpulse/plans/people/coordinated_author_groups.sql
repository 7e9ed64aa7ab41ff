WITH RECURSIVE links AS (
    SELECT DISTINCT a.author, b.author AS other
    FROM posts AS a JOIN posts AS b USING (title_words)
    WHERE len(title_words) > 0 AND a.author <> b.author
        AND abs(a.created_utc - b.created_utc) <= 600
), reachable AS (
    SELECT author, other FROM links
    UNION
    SELECT reachable.author, links.other FROM reachable JOIN links ON links.author = reachable.other
)
SELECT author, group_author, count(*) OVER (PARTITION BY group_author) AS group_size,
    (sum(n) OVER (PARTITION BY group_author))::BIGINT AS group_posts
FROM (SELECT author, min(other) AS group_author FROM reachable GROUP BY author)
JOIN (SELECT author, count(*) AS n FROM posts GROUP BY author) USING (author)
