WITH titles AS (
    SELECT keywords[1] = 'velmor' AS is_velmor, list_distinct(title_words) AS words,
        count(*) FILTER (keywords[1] = 'velmor') OVER () AS velmor_total,
        count(*) FILTER (keywords[1] = 'drask') OVER () AS drask_total
    FROM posts
    WHERE len(keywords) = 1
), cells AS (
    SELECT word, count(*) FILTER (is_velmor) AS velmor, count(*) FILTER (NOT is_velmor) AS drask,
        velmor + 0.5::DOUBLE AS a, max(velmor_total) + 1 - a AS b,
        drask + 0.5::DOUBLE AS c, max(drask_total) + 1 - c AS d,
        ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z
    FROM (SELECT *, unnest(words) AS word FROM titles)
    WHERE NOT regexp_matches(word, 'velmor|drask')
    GROUP BY word
)
SELECT if(z > 0, 'velmor', 'drask') AS keyword, word, if(z > 0, velmor, drask) AS posts,
    if(z > 0, drask, velmor) AS rival_posts, abs(z) AS z_score,
    row_number() OVER (PARTITION BY z > 0 ORDER BY round(abs(z), 9) DESC, word)::INT AS position
FROM cells
WHERE z != 0
QUALIFY position <= 25
