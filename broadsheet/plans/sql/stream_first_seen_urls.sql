SELECT url, sent_at AS first_sent_at, id, source, title,
       max(sent_at) OVER (PARTITION BY url) AS last_sent_at, count(*) OVER (PARTITION BY url) AS sightings
FROM (SELECT DISTINCT * FROM ${deliveries} WHERE url <> '')
QUALIFY row_number() OVER (PARTITION BY url ORDER BY sent_at, partition_no, msg_offset) = 1
