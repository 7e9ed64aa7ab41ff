SELECT topic, count(*) AS messages,
    count(*) FILTER (msg_key != encode(keyword)) AS wrong_key,
    count(*) FILTER (candidate_key != keyword) AS wrong_candidate,
    count(*) FILTER (NOT contains(lower(title), keyword)) AS keyword_not_in_title,
    count(*) FILTER (month_key != strftime("timestamp", '%Y-%m')) AS wrong_month,
    count(*) FILTER (created_utc != epoch("timestamp")) AS wrong_clock
FROM messages
GROUP BY topic
