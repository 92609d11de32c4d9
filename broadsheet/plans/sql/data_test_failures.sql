SELECT article_id, 'source' AS column_name, if(source IS NULL, 'not_null', 'accepted_values') AS test, source, url
FROM ${stg_articles}
WHERE source IS NULL OR source NOT IN (SELECT source FROM feed_sources)
