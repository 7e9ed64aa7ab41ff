SELECT message_id, topic, partition_no, appended_at,
    lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY appended_at, message_id)
        AS previous_offset,
    offset_no, if(offset_no > previous_offset, 'gap', 'reset') AS kind,
    CASE WHEN kind = 'gap' THEN offset_no - previous_offset - 1 END AS missing_offsets
FROM post_messages
QUALIFY offset_no <> previous_offset + 1
