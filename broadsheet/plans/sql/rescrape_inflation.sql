WITH urls AS (SELECT source, url, count(*) AS copies FROM ${stg_articles} WHERE url <> '' GROUP BY source, url)
SELECT source, sum(copies)::BIGINT AS article_count, count(*) AS distinct_urls, sum(copies) / count(*) AS inflation,
       count(*) FILTER (copies > 1) AS rescraped_urls, max(copies) AS max_copies,
       count(*) FILTER (
           EXISTS (FROM urls o WHERE o.url = u.url AND o.source IS NOT NULL AND o.source IS DISTINCT FROM u.source)
       ) AS shared_urls
FROM urls u
GROUP BY source
