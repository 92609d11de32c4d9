WITH urls AS (
    SELECT source, url, list(DISTINCT path ORDER BY path) AS paths,
           min(processed_at) FILTER (path = 'batch') AS batch_at,
           min(processed_at) FILTER (path = 'streaming') AS streaming_at
    FROM (SELECT *, regexp_extract(object_key, '(?:^|/)(batch|streaming)_[^/]*$', 1) AS path FROM silver_articles)
    WHERE path <> '' AND url <> ''
    GROUP BY source, url
)
SELECT source, count(*) FILTER (paths = ['batch']) AS batch_only,
       count(*) FILTER (paths = ['streaming']) AS streaming_only, count(*) FILTER (len(paths) = 2) AS both_paths,
       count(*) FILTER (streaming_at < batch_at) AS streaming_first,
       count(*) FILTER (batch_at < streaming_at) AS batch_first
FROM urls
GROUP BY source
