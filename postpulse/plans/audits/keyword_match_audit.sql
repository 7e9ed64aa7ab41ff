SELECT keyword, word, count(*) AS posts,
    count(*) FILTER (NOT list_contains(title_words, keyword)) AS doubtful_posts,
    avg(sentiment) AS mean_sentiment
FROM (
    SELECT *, unnest(list_distinct(title_words)) AS word
    FROM (SELECT title_words, sentiment, unnest(keywords || policies) AS keyword FROM posts)
)
WHERE contains(word, keyword)
GROUP BY keyword, word
