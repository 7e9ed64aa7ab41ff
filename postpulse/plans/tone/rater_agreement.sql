WITH judged AS (
    SELECT *, (
        SELECT avg(other.label) FROM title_ratings AS other
        WHERE other.post_id = own.post_id AND other.rater_id != own.rater_id
    ) AS consensus
    FROM title_ratings AS own
)
SELECT rater_id, count(*) AS ratings, count(*) - count(label) AS skipped,
    count(label - consensus) AS compared,
    avg((label = sign(consensus))::INT) AS agreement,
    avg(label - consensus) AS bias
FROM judged
GROUP BY rater_id
