WITH rated AS (
    SELECT id, sign(sum(label)) AS label, sign(sentiment) AS predicted
    FROM posts JOIN title_ratings ON post_id = id
    GROUP BY id, sentiment
), cells AS (
    SELECT label, unnest([-1, 0, 1]) AS predicted FROM (SELECT unnest([-1, 0, 1]) AS label)
)
SELECT label, predicted, count(id) AS posts,
    count(id) / nullif(sum(count(id)) OVER (PARTITION BY label), 0) AS share_of_label
FROM cells LEFT JOIN rated USING (label, predicted)
GROUP BY label, predicted
