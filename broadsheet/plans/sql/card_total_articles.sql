SELECT count(*) AS article_count FROM articles_gold
