WITH files AS (
    SELECT *, CASE WHEN starts_with(object_key, 'raw_news/') THEN 'cleaned_news/' || object_key[10:] END AS silver_key
    FROM ${bronze_files}
),
planned AS (
    SELECT *, CASE WHEN silver_key IS NULL THEN 'ignore'
                   WHEN silver_key IN (SELECT object_key FROM silver_articles) THEN 'skip'
                   WHEN records IS NULL THEN 'unreadable'
                   ELSE 'clean' END AS action
    FROM files
)
SELECT object_key, action, silver_key, CASE WHEN action <> 'ignore' THEN 'archived/' || object_key END AS archive_key,
       CASE WHEN action = 'clean' THEN len(records) END AS records, strlen(body) AS size_bytes
FROM planned
