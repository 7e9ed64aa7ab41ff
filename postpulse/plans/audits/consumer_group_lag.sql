WITH positions AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, commit_id DESC) = 1
)
SELECT group_name, topic, partition_no, next_offset, max(offset_no) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR offset_no >= next_offset) AS unread_messages,
    min(appended_at) FILTER (next_offset IS NULL OR offset_no >= next_offset) AS oldest_unread_at
FROM feed_messages
JOIN (SELECT DISTINCT group_name, topic FROM offset_commits) USING (topic)
LEFT JOIN positions USING (group_name, topic, partition_no)
GROUP BY group_name, topic, partition_no, next_offset
