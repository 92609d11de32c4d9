SELECT source, row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, author)::INTEGER AS place, author,
       count(*) AS article_count, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM ${stg_articles}
WHERE author IS NOT NULL
GROUP BY source, author
QUALIFY place <= 10
