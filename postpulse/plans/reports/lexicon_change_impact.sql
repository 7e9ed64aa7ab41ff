WITH rescored AS (
    SELECT community, keyword, date, sentiment AS a, (
        SELECT coalesce(sum(pol_i) / (count(*) * 10000), 0)
        FROM unnest(regexp_extract_all(lower(title), '\p{L}+')) AS u(word)
        JOIN lexicon_next USING (word)
    ) AS b
    FROM scored WHERE "timestamp" > TIMESTAMP '2024-01-01'
), boxed AS (
    SELECT *, quantile_cont(a, 0.25) OVER day AS a1, quantile_cont(a, 0.75) OVER day AS a3,
        quantile_cont(b, 0.25) OVER day AS b1, quantile_cont(b, 0.75) OVER day AS b3
    FROM rescored WINDOW day AS (PARTITION BY community, keyword, date)
), figures AS (
    SELECT community, keyword, date, count(*) AS messages,
        count(*) FILTER (abs(a - b) > 1e-9) AS changed_messages,
        avg(a) AS old_mean, avg(b) AS new_mean,
        least(a1, min(a) FILTER (a >= a1 - 1.5 * (a3 - a1) - 1e-9)) AS old_whisker_low,
        least(b1, min(b) FILTER (b >= b1 - 1.5 * (b3 - b1) - 1e-9)) AS new_whisker_low,
        a1 AS old_q1, b1 AS new_q1, median(a) AS old_median, median(b) AS new_median,
        a3 AS old_q3, b3 AS new_q3,
        greatest(a3, max(a) FILTER (a <= a3 + 1.5 * (a3 - a1) + 1e-9)) AS old_whisker_high,
        greatest(b3, max(b) FILTER (b <= b3 + 1.5 * (b3 - b1) + 1e-9)) AS new_whisker_high
    FROM boxed GROUP BY community, keyword, date, a1, a3, b1, b3
)
SELECT *, greatest(abs(old_whisker_low - new_whisker_low), abs(old_q1 - new_q1),
    abs(old_median - new_median), abs(old_q3 - new_q3),
    abs(old_whisker_high - new_whisker_high)) > 1e-9 AS report_changes
FROM figures WHERE changed_messages > 0
