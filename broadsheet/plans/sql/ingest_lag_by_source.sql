WITH lags AS (
    SELECT source, count(*) AS n,
           list_sort(list(floor((epoch_us(processed_at) - epoch_us(date)) / 1e6)::BIGINT)) AS lags
    FROM articles_gold
    WHERE date IS NOT NULL AND processed_at IS NOT NULL
    GROUP BY source
)
SELECT source, n AS articles, len(list_filter(lags, lambda lag: lag < 0)) AS negative_lags,
       lags[(50 * n + 99) // 100] AS p50_seconds, lags[(90 * n + 99) // 100] AS p90_seconds,
       lags[(99 * n + 99) // 100] AS p99_seconds, lags[n] AS max_seconds
FROM lags
