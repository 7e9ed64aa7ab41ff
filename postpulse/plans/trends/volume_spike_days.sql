WITH calendar AS (
    SELECT keyword, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM mentions GROUP BY keyword
), days AS (
    SELECT keyword, date, count(id) AS mentions, avg(sentiment) AS mean_sentiment
    FROM calendar LEFT JOIN mentions USING (keyword, date)
    GROUP BY keyword, date
)
SELECT keyword, date, mentions, avg(mentions) OVER baseline AS baseline_mean,
    stddev_samp(mentions) OVER baseline AS baseline_sd,
    (mentions - baseline_mean) / baseline_sd AS z_score, mean_sentiment
FROM days
WINDOW baseline AS (PARTITION BY keyword ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 28 AND min(mentions) OVER baseline < max(mentions) OVER baseline
    AND z_score > 3 + 1e-9
