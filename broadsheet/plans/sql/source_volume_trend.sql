WITH counts AS (
    SELECT source, ingested_at::DATE AS processed_day, count(*) AS n
    FROM ${stg_articles}
    WHERE source IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY source, processed_day
),
calendar AS (
    SELECT source,
           unnest(generate_series(min(processed_day), max(processed_day), INTERVAL 1 DAY))::DATE AS processed_day
    FROM counts
    GROUP BY source
)
SELECT source, processed_day, coalesce(n, 0) AS article_count,
       avg(article_count) OVER (days ROWS 6 PRECEDING) AS avg_7d,
       sum(article_count) OVER days::BIGINT AS running_total,
       article_count - lag(article_count, 7) OVER days AS week_change
FROM calendar LEFT JOIN counts USING (source, processed_day)
WINDOW days AS (PARTITION BY source ORDER BY processed_day)
