WITH texts AS (
    SELECT id, 'body' AS part, selftext AS text FROM posts
    UNION ALL SELECT id, 'both', concat(title, ' ', selftext) FROM posts
), hits AS (
    SELECT id, part, pol_i / 10000 AS polarity
    FROM (SELECT id, part, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM texts)
    JOIN lexicon USING (word)
)
SELECT id, sentiment AS title_sentiment,
    coalesce(avg(polarity) FILTER (part = 'body'), 0) AS body_sentiment,
    coalesce(avg(polarity) FILTER (part = 'both'), 0) AS combined_sentiment,
    count(*) FILTER (part = 'both') AS lexicon_hits
FROM posts LEFT JOIN hits USING (id)
GROUP BY id, sentiment
