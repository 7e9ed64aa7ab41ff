WITH hits AS (
    SELECT id, count(*) AS hits, sum(pol_i) AS total
    FROM (SELECT id, unnest(title_words) AS word FROM posts) JOIN lexicon USING (word)
    GROUP BY id
)
SELECT community, month_key, count(*) AS posts, count(*) FILTER (blank) AS blank_titles,
    count(*) FILTER (NOT blank AND total IS NULL) AS unmatched_titles,
    count(*) FILTER (total = 0) AS neutral_titles, count(*) FILTER (total <> 0) AS polar_titles,
    sum(len(title_words))::BIGINT AS words, coalesce(sum(hits), 0)::BIGINT AS lexicon_hits
FROM (SELECT *, regexp_full_match(coalesce(title, ''), '[\t-\r\x85\pZ]*') AS blank FROM posts)
LEFT JOIN hits USING (id)
GROUP BY community, month_key
