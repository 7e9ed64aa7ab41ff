SELECT community, keyword, date, count(*) AS number_of_posts,
    sum(num_comments)::BIGINT AS total_comments
FROM messages
GROUP BY community, keyword, date
