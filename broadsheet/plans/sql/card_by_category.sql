SELECT category, count(*) AS article_count FROM articles_gold GROUP BY category
