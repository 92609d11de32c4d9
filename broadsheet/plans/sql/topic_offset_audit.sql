WITH messages AS (
    SELECT partition_no, msg_offset, count(*) AS copies,
           msg_offset - lag(msg_offset) OVER log AS step,
           sent_at < lag(sent_at) OVER log AS early,
           count(msg_value) OVER (PARTITION BY partition_no, msg_value ORDER BY msg_offset) > 1 AS again
    FROM topic_messages
    GROUP BY partition_no, msg_offset, sent_at, msg_value
    WINDOW log AS (PARTITION BY partition_no ORDER BY msg_offset)
)
SELECT partition_no, sum(copies)::BIGINT AS deliveries, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (step > 1) AS gaps,
       coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets, count(*) FILTER (early) AS out_of_order,
       count(*) FILTER (again) AS resent
FROM messages
GROUP BY partition_no
