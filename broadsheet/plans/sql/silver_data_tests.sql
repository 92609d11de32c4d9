WITH failures (column_name, test, failing_value, object_key) AS (
    SELECT 'id', 'unique', id, object_key FROM silver_articles QUALIFY count(id) OVER (PARTITION BY id) > 1
    UNION ALL SELECT 'id', 'not_null', NULL, object_key FROM silver_articles WHERE id IS NULL
    UNION ALL SELECT 'title', 'not_null', NULL, object_key FROM silver_articles WHERE title IS NULL
    UNION ALL SELECT 'source', 'not_null', NULL, object_key FROM silver_articles WHERE source IS NULL
    UNION ALL SELECT 'content', 'not_null', NULL, object_key FROM silver_articles WHERE content IS NULL
    UNION ALL
    SELECT 'source', 'accepted_values', source, object_key
    FROM silver_articles
    WHERE source IS NOT NULL AND source NOT IN (SELECT source FROM feed_sources)
)
SELECT column_name, test, failing_value, count(*) AS records, min(object_key) AS first_object_key
FROM failures
GROUP BY column_name, test, failing_value
