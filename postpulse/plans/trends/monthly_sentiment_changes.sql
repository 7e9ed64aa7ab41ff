WITH months AS (
    SELECT community, keyword, date_trunc('month', date)::DATE AS month,
        count(*) AS total_entries, coalesce(sum(num_comments), 0)::BIGINT AS total_comments,
        sum(sentiment) AS total_sentiment, avg(sentiment) AS mean_sentiment
    FROM scored
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT months.*,
    months.total_entries - coalesce(earlier.total_entries, 0) AS entries_change,
    months.mean_sentiment - earlier.mean_sentiment AS sentiment_change
FROM months
LEFT JOIN months AS earlier
    ON earlier.community IS NOT DISTINCT FROM months.community
    AND earlier.keyword = months.keyword
    AND earlier.month + INTERVAL 1 MONTH = months.month
