SELECT DISTINCT partition_no, msg_offset, page_id, id, url, fetched_at
FROM ${deliveries} JOIN article_pages USING (url)
WHERE url <> '' AND http_status < 400 AND fetched_at BETWEEN sent_at - INTERVAL 6 HOUR AND sent_at
