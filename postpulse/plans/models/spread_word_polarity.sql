WITH RECURSIVE uses AS MATERIALIZED (
    SELECT id, word, pol_i / 10000 AS known
    FROM (SELECT DISTINCT id, unnest(title_words) AS word FROM posts) LEFT JOIN lexicon USING (word)
), spread AS (
    SELECT 0 AS pass, word, count(*) AS posts, coalesce(known, 0)::DOUBLE AS polarity
    FROM uses GROUP BY word, known
    UNION ALL
    SELECT pass + 1, word, count(*), coalesce(known, avg(title_mean))
    FROM (
        SELECT pass, word, known, avg(polarity) OVER (PARTITION BY id) AS title_mean
        FROM spread JOIN uses USING (word) WHERE pass < 10
    )
    GROUP BY pass, word, known
)
SELECT word, posts, polarity
FROM spread ANTI JOIN lexicon USING (word)
WHERE pass = 10 AND posts >= 5
