WITH splits AS (
    SELECT community, keyword, date,
        count(*) OVER earlier AS mentions_before, count(*) OVER later AS mentions_after,
        avg(sentiment) OVER earlier AS sentiment_before,
        avg(sentiment) OVER later AS sentiment_after
    FROM mentions
    WHERE date IS NOT NULL
    WINDOW earlier AS (PARTITION BY community, keyword ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
        later AS (PARTITION BY community, keyword ORDER BY date DESC)
)
SELECT *, abs(sentiment_after - sentiment_before)
    * sqrt(mentions_before * mentions_after / (mentions_before + mentions_after)) AS strength
FROM splits
WHERE least(mentions_before, mentions_after) >= 10
QUALIFY row_number() OVER (
    PARTITION BY community, keyword ORDER BY round(strength, 9) DESC, date) = 1
