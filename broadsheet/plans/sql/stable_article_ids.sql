SELECT object_key, pos, id, sha256(length(source) || ':' || source || nullif(url, '')) AS stable_id,
       if(stable_id IS NULL, 1, count(*) OVER (PARTITION BY source, url)) AS copies,
       stable_id IS NULL OR row_number() OVER (PARTITION BY source, url ORDER BY object_key, pos) = 1 AS is_first
FROM silver_articles
