SELECT community, paused_at, started_at AS resumed_at,
    pause / nullif(avg(pause) OVER (PARTITION BY community), 0) AS times_usual
FROM (
    SELECT *,
        lag(started_at) OVER (PARTITION BY community ORDER BY started_at, run_id) AS paused_at,
        epoch_us(started_at) - epoch_us(paused_at) AS pause
    FROM fetch_runs
    WHERE ended_at IS NOT NULL
)
QUALIFY times_usual > 5
