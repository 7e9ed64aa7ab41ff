WITH dated AS (
    SELECT keyword, make_timestamp(created_utc * 1000000)::DATE AS date, sentiment
    FROM comments
    JOIN (VALUES ('velmor'), ('drask')) AS k(keyword) ON contains(lower(title), keyword)
    WHERE created_utc IS NOT NULL
), boxes AS (
    SELECT keyword, date, quantile_cont(sentiment, 0.25) AS q1,
        quantile_cont(sentiment, 0.5) AS median, quantile_cont(sentiment, 0.75) AS q3,
        1.5 * (q3 - q1) + 1e-9 AS reach
    FROM dated
    GROUP BY keyword, date
)
SELECT keyword, date, count(*) AS comments,
    least(min(sentiment) FILTER (sentiment >= q1 - reach), q1) AS whisker_low, q1, median, q3,
    greatest(max(sentiment) FILTER (sentiment <= q3 + reach), q3) AS whisker_high
FROM dated JOIN boxes USING (keyword, date)
GROUP BY keyword, date, q1, median, q3
