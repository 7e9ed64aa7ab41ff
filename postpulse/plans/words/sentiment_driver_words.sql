WITH uses AS (
    SELECT keyword, strftime("timestamp", '%Y-%m') AS month_key,
        unnest(regexp_extract_all(lower(title), '\p{L}+')) AS word
    FROM mentions WHERE "timestamp" IS NOT NULL
)
SELECT keyword, month_key, if(pol_i > 0, 'positive', 'negative') AS direction,
    (row_number() OVER (
        PARTITION BY keyword, month_key, direction ORDER BY abs(count(*) * pol_i) DESC, word
    ))::INT AS position,
    word, count(*) AS occurrences, count(*) * pol_i / 10000 AS total_polarity
FROM uses JOIN lexicon USING (word)
WHERE pol_i <> 0
GROUP BY keyword, month_key, word, pol_i
QUALIFY position <= 10
