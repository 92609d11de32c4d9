SELECT partition_no, msg_offset, sent_at, record IS NOT NULL AS is_article,
       record ->> 'id' AS id, record ->> 'title' AS title, record ->> 'author' AS author, record ->> 'date' AS date,
       record ->> 'category' AS category, record ->> 'content' AS content, record ->> 'source' AS source,
       record ->> 'url' AS url
FROM (SELECT *, CASE WHEN ${json_kind(msg_value)} = 'OBJECT' THEN msg_value END AS record FROM topic_messages)
