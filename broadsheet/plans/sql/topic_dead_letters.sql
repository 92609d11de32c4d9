SELECT partition_no, msg_offset, sent_at, msg_key, msg_value,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN kind IS NULL THEN 'not_json' ELSE 'not_object' END AS reason,
       count(*) AS deliveries
FROM (SELECT *, ${json_kind(msg_value)} AS kind FROM topic_messages)
WHERE kind IS DISTINCT FROM 'OBJECT'
GROUP BY ALL
