SELECT row_number() OVER (ORDER BY count(*) DESC, author NULLS LAST)::INTEGER AS place,
       author, count(*) AS article_count
FROM articles_gold
GROUP BY author
QUALIFY place <= 10
