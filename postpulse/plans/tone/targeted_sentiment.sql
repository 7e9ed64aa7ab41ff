WITH tokens AS (
    SELECT id, unnest(title_words) AS word, generate_subscripts(title_words, 1) AS place
    FROM posts WHERE len(keywords) = 2
), targets AS (
    SELECT id, unnest(keywords) AS keyword, sentiment AS title_sentiment
    FROM posts WHERE len(keywords) = 2
), nearest AS (
    SELECT id, keyword, pol_i, min(abs(hit.place - naming.place)) AS distance
    FROM tokens AS hit JOIN lexicon USING (word) JOIN targets USING (id)
    JOIN tokens AS naming USING (id)
    WHERE contains(naming.word, keyword)
    GROUP BY id, keyword, hit.place, pol_i
    QUALIFY rank() OVER (PARTITION BY id, hit.place ORDER BY distance) = 1
)
SELECT id, keyword, count(pol_i) AS words, coalesce(avg(pol_i) / 10000, 0) AS sentiment,
    title_sentiment
FROM targets LEFT JOIN nearest USING (id, keyword)
GROUP BY id, keyword, title_sentiment
