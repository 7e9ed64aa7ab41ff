SELECT run_id, runs.community, count(id) AS posts_fetched,
    count(*) FILTER (len(keywords) > 0) AS posts_matched,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1000 AS latency_ms,
    CASE WHEN latency_ms > 0 THEN posts_fetched / latency_ms END AS posts_per_ms
FROM fetch_runs AS runs LEFT JOIN listings USING (run_id)
GROUP BY run_id, runs.community, started_at, ended_at
