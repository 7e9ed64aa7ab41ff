SELECT message_id, coalesce(created, "timestamp") AS event_time,
    CASE WHEN created IS NOT NULL THEN 'epoch' WHEN "timestamp" IS NOT NULL THEN 'text'
         ELSE 'none' END AS time_source,
    strftime(event_time, '%Y-%m') AS month_key,
    date_diff('second', created, "timestamp") AS clock_offset_seconds,
    created::DATE <> date AS day_changed
FROM (SELECT *, make_timestamp(created_utc * 1000000) AS created FROM messages)
