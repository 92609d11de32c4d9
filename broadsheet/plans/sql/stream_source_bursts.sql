WITH paused AS (
    SELECT msg_key, sent_at,
           sent_at > lag(sent_at) OVER (PARTITION BY msg_key ORDER BY sent_at) + INTERVAL 1 HOUR AS after_pause
    FROM topic_messages
)
SELECT msg_key, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS deliveries
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY msg_key ORDER BY sent_at) AS burst FROM paused)
GROUP BY msg_key, burst
