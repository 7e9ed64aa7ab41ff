WITH paused AS (
    SELECT author, created_utc, sentiment,
        created_utc - lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc) AS pause
    FROM comment_versions
    WHERE author <> 'None' AND created_utc IS NOT NULL
), numbered AS (
    SELECT *, make_timestamp(created_utc * 1000000) AS written,
        count(*) FILTER (pause > 1800) OVER (PARTITION BY author ORDER BY created_utc) AS session
    FROM paused
)
SELECT author, min(written) AS first_at, max(written) AS last_at, count(*) AS messages,
    avg(sentiment) AS mean_sentiment
FROM numbered
GROUP BY author, session
