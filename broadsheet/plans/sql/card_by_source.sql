SELECT source, count(*) AS article_count, count(*) / sum(count(*)) OVER () AS share FROM articles_gold GROUP BY source
