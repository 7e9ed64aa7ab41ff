SELECT community, count(*) AS posts,
    CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS slope,
    CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) > min(y) THEN corr(y, x) END AS correlation
FROM (
    SELECT community, sentiment AS x, ln(1 + num_comments::DOUBLE) AS y
    FROM posts WHERE num_comments >= 0
)
GROUP BY community
