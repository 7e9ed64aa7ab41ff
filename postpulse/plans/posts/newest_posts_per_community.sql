SELECT community,
    (row_number() OVER (PARTITION BY community ORDER BY created_utc DESC, id DESC))::INT
        AS position,
    id, title, created_utc, num_comments
FROM posts
QUALIFY position <= 100
