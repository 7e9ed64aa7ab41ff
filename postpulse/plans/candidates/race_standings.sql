WITH entries AS (
    SELECT community, keyword, sentiment, contains(lower(title), keyword) AS named,
        CASE WHEN created_utc < epoch(TIMESTAMP '2024-10-14') THEN 'before' ELSE 'after' END AS period
    FROM posts, unnest(['nurses', 'teachers', 'tenants']) AS u(keyword)
    WHERE created_utc BETWEEN epoch(TIMESTAMP '2024-03-01') AND epoch(TIMESTAMP '2024-11-20')
), tones AS (
    SELECT community, period, keyword, count(*) FILTER (named) AS posts,
        posts / sum(posts) OVER (PARTITION BY community, period) AS share,
        avg(sentiment) FILTER (named) AS mean_sentiment
    FROM entries GROUP BY community, period, keyword
    QUALIFY sum(posts) OVER (PARTITION BY community, period) > 0
)
SELECT *, CASE WHEN posts > 0 THEN 1 + (
    SELECT count(*) FROM tones AS other
    WHERE other.community = own.community AND other.period = own.period
        AND other.mean_sentiment > own.mean_sentiment + 1e-9
) END::INT AS place
FROM tones AS own
