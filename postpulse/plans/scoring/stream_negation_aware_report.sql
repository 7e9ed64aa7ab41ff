WITH spelled AS (
    SELECT title, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT title, regexp_extract_all(lower(title), '\p{L}+') AS words FROM messages)
), runs AS (
    -- A word shares its run with the modifiers just before it.
    SELECT *, count(*) FILTER (factor_pct IS NULL) OVER (
        PARTITION BY title ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM spelled LEFT JOIN word_modifiers USING (word) LEFT JOIN lexicon USING (word)
), scaled AS (
    SELECT title, pol_i, product(factor_pct / 100) OVER (
        PARTITION BY title, run ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS factor
    FROM runs
), titles AS (
    SELECT title, avg(greatest(-1, least(1, pol_i / 10000 * coalesce(factor, 1)))) AS worth,
        count(factor) > 0 AS modified
    FROM scaled WHERE pol_i IS NOT NULL GROUP BY title
)
SELECT community, keyword, date, count(*) AS number_of_posts,
    count(*) FILTER (modified) AS modified_posts, avg(coalesce(worth, 0)) AS mean_sentiment,
    quantile_cont(coalesce(worth, 0), 0.25) AS q1, median(coalesce(worth, 0)) AS median,
    quantile_cont(coalesce(worth, 0), 0.75) AS q3
FROM messages LEFT JOIN titles USING (title)
WHERE "timestamp" > TIMESTAMP '2024-01-01'
GROUP BY community, keyword, date
