WITH weekly AS (
    SELECT date_trunc('week', created)::DATE AS week_start, word, count(DISTINCT id) AS n
    FROM (SELECT id, created, unnest(title_words) AS word FROM posts)
    GROUP BY week_start, word
), compared AS (
    SELECT this.week_start, this.word, this.n AS posts, coalesce(earlier.n, 0) AS previous_posts,
        (this.n + 1) / (previous_posts + 1) AS growth
    FROM weekly AS this
    LEFT JOIN weekly AS earlier
        ON earlier.word = this.word AND earlier.week_start = this.week_start - 7
    WHERE this.week_start > (SELECT date_trunc('week', min(created)) FROM posts)
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, posts DESC, word))::INT
        AS position,
    word, posts, previous_posts, growth
FROM compared
WHERE posts >= 5 AND posts > previous_posts
QUALIFY position <= 20
