WITH timed AS (
    SELECT source, processed_at,
           epoch_us(processed_at) - lag(epoch_us(processed_at)) OVER (PARTITION BY source ORDER BY processed_at)
               AS pause
    FROM articles_gold
    WHERE processed_at IS NOT NULL
)
SELECT source, count(processed_at) AS articles, max(processed_at) AS last_processed_at,
       ((SELECT epoch_us(max(processed_at)) FROM timed) - epoch_us(max(processed_at))) // 1000000 AS seconds_behind,
       max(pause) // 1000000 AS longest_pause_seconds,
       coalesce(max(processed_at) + INTERVAL 86401 SECOND <= (SELECT max(processed_at) FROM timed), true) AS stale
FROM feed_sources LEFT JOIN timed USING (source)
GROUP BY source
