SELECT message_id, candidate_key AS candidate, substr(title, 1, 10) AS title_start,
    coalesce(nullif(substr(title, 1, 30), ''), 'NULL') AS title_preview,
    coalesce(nullif(substr(selftext, 1, 30), ''), 'NULL') AS selftext_preview,
    CASE WHEN json_type(body, '$.sentiment') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (body ->> 'sentiment')::DOUBLE END AS sentiment
FROM feed
WHERE topic = 'candidate' AND candidate_key IS NOT NULL AND title IS NOT NULL
