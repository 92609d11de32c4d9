SELECT processed_at::DATE AS processed_day, count(*) AS records, count(DISTINCT object_key) AS source_files,
       count(DISTINCT id) AS distinct_ids, sum(coalesce(length(content), 0))::BIGINT AS content_chars
FROM silver_articles
GROUP BY processed_day
