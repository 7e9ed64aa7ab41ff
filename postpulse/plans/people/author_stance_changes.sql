WITH tones AS (
    SELECT keyword, ['negative', 'neutral', 'positive'] AS stances,
        sign(round(avg(sentiment) FILTER (date < DATE '2024-11-05'), 9)) AS earlier,
        sign(round(avg(sentiment) FILTER (date >= DATE '2024-11-05'), 9)) AS later
    FROM mentions
    WHERE date IS NOT NULL AND author != 'None'
    GROUP BY keyword, author
), moves AS (
    SELECT keyword, coalesce(stances[earlier + 2], 'silent') AS stance_before,
        coalesce(stances[later + 2], 'silent') AS stance_after, count(*) AS authors
    FROM tones
    GROUP BY ALL
)
SELECT *, authors / sum(authors) OVER (PARTITION BY keyword, stance_before) AS share_of_stance
FROM moves
