WITH tones AS MATERIALIZED (
    SELECT keyword, grp, date, avg(sentiment) AS tone
    FROM mentions JOIN communities USING (community)
    WHERE grp IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT a.keyword, a.grp AS leader, b.grp AS follower, lag_days::INT AS lag_days,
        CASE WHEN b.date - a.date = lag_days THEN a.tone END AS x,
        CASE WHEN b.date - a.date = lag_days THEN b.tone END AS y
    FROM tones a JOIN tones b ON a.keyword = b.keyword AND a.grp != b.grp, range(8) AS r(lag_days)
)
SELECT keyword, leader, follower, lag_days, count(x) AS days,
    CASE WHEN count(x) >= 3 AND least(max(x) - min(x), max(y) - min(y)) >= 1e-9
         THEN corr(x, y) END AS correlation
FROM pairs GROUP BY keyword, leader, follower, lag_days
