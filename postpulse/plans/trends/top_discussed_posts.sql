SELECT keyword, date, (row_number() OVER (day ORDER BY num_comments DESC, id))::INT AS position,
    id, title, num_comments, sentiment,
    CASE WHEN sum(num_comments) OVER day > 0 THEN num_comments / sum(num_comments) OVER day END
        AS share_of_day
FROM mentions
WHERE date IS NOT NULL AND num_comments IS NOT NULL
WINDOW day AS (PARTITION BY keyword, date)
QUALIFY position <= 10
