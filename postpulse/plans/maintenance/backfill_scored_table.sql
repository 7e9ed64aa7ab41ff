WITH chosen AS (
    SELECT message_id, keyword, strftime("timestamp", '%Y-%m') AS event_month,
        if(event_month IN ('2024-10', '2024-11'), 'title_and_body', 'title') AS scored_on,
        if(scored_on = 'title', title, concat(title, ' ', selftext)) AS text
    FROM messages
)
SELECT * EXCLUDE (text), (
    SELECT coalesce(avg(pol_i) / 10000, 0)
    FROM unnest(regexp_extract_all(lower(text), '\p{L}+')) AS u(word) JOIN lexicon USING (word)
) AS sentiment
FROM chosen
