WITH boxed AS (
    SELECT *, quantile_cont(sentiment, 0.25) OVER day AS q1,
        quantile_cont(sentiment, 0.75) OVER day AS q3
    FROM scored
    WHERE "timestamp" > TIMESTAMP '2024-01-01'
    WINDOW day AS (PARTITION BY community, keyword, date)
)
SELECT community, keyword, date, count(*) AS number_of_posts,
    coalesce(sum(num_comments), 0)::BIGINT AS total_comments,
    least(q1, min(sentiment) FILTER (sentiment >= q1 - 1.5 * (q3 - q1) - 1e-9)) AS whisker_low,
    q1, median(sentiment) AS median, q3,
    greatest(q3, max(sentiment) FILTER (sentiment <= q3 + 1.5 * (q3 - q1) + 1e-9)) AS whisker_high
FROM boxed
GROUP BY community, keyword, date, q1, q3
