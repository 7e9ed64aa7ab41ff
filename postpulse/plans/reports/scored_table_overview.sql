SELECT community, keyword, count(*) AS n_rows, 11 AS n_columns,
    coalesce(string_agg(DISTINCT month_key, ',' ORDER BY month_key)
        FILTER (recent AND month_key <> ''), '') AS months,
    coalesce(string_agg(DISTINCT day, ',' ORDER BY day) FILTER (recent), '') AS dates
FROM (SELECT *, "timestamp" > TIMESTAMP '2024-01-01' AS recent, date::VARCHAR AS day FROM messages)
GROUP BY community, keyword
