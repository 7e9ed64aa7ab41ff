SELECT group_name, message_id, topic, partition_no, offset_no, id
FROM feed JOIN (SELECT DISTINCT group_name, topic FROM offset_commits) AS reader USING (topic)
WHERE offset_no >= coalesce((
    SELECT next_offset FROM offset_commits AS c
    WHERE c.group_name = reader.group_name AND c.topic = feed.topic
        AND c.partition_no = feed.partition_no
    ORDER BY committed_at DESC, commit_id DESC LIMIT 1
), offset_no)
