SELECT keyword, id,
    CASE WHEN stored.appended_at IS NULL THEN 'inserted'
         WHEN listed.fetched_at > stored.appended_at THEN 'updated' ELSE 'kept' END AS action,
    if(action = 'kept', stored.score, listed.score) AS score,
    if(action = 'kept', stored.num_comments, listed.num_comments) AS num_comments,
    if(action = 'kept', stored.appended_at, listed.fetched_at) AS as_of
FROM mentions AS stored
FULL JOIN (SELECT *, unnest(keywords) AS keyword FROM posts) AS listed USING (keyword, id)
