SELECT date::DATE AS article_date, count(*) AS article_count FROM articles_gold GROUP BY article_date
