WITH verdicts AS (
    SELECT label, threshold, if(abs(sentiment) > threshold + 1e-12, sign(sentiment), 0) AS verdict
    FROM (SELECT id, sentiment, unnest(range(21)) / 20 AS threshold FROM posts)
    JOIN (
        SELECT post_id AS id, sign(sum(label)) AS label
        FROM title_ratings WHERE label IS NOT NULL GROUP BY post_id
    ) USING (id)
)
SELECT threshold, count(*) AS posts, avg((verdict = 0)::INT) AS neutral_share,
    avg((verdict = label)::INT) AS accuracy
FROM verdicts
GROUP BY threshold
