SELECT grouping(source) = 0 AS by_source, grouping(category) = 0 AS by_category,
       grouping(published_month) = 0 AS by_month, source, category, published_month,
       count(*) AS article_count, count(DISTINCT author) AS author_count
FROM (SELECT *, date_trunc('month', published_at)::DATE AS published_month FROM ${stg_articles})
GROUP BY CUBE (source, category, published_month)
HAVING count(*) > 0
