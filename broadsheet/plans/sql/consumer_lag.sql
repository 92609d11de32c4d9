WITH offered AS (
    SELECT partition_no, msg_offset, sent_at,
           unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
    FROM topic_messages
)
SELECT consumer_group, partition_no, next_offset AS committed_offset, max(msg_offset) + 1 AS end_offset,
       count(DISTINCT msg_offset) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS pending,
       min(sent_at) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_pending_at
FROM offered LEFT JOIN ${positions} USING (consumer_group, partition_no)
GROUP BY consumer_group, partition_no, next_offset
