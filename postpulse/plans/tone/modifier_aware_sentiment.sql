WITH tokens AS (
    SELECT id, place, pol_i / 10000 AS polarity, factor_pct / 100 AS factor,
        count(*) FILTER (factor_pct IS NULL) OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM (
        SELECT id, unnest(title_words) AS word, generate_subscripts(title_words, 1) AS place
        FROM posts
    )
    LEFT JOIN lexicon USING (word) LEFT JOIN word_modifiers USING (word)
), hits AS (
    SELECT id, polarity, product(factor) OVER (
        PARTITION BY id, run ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS scale
    FROM tokens
    QUALIFY polarity IS NOT NULL
)
SELECT id,
    coalesce(avg(greatest(-1, least(1, polarity * coalesce(scale, 1))))
        FILTER (polarity IS NOT NULL), 0) AS sentiment,
    coalesce(avg(polarity), 0) AS plain_sentiment, count(scale) AS modified_words
FROM posts LEFT JOIN hits USING (id)
GROUP BY id
