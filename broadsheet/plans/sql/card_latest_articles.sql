SELECT row_number() OVER (ORDER BY processed_at DESC NULLS FIRST, id)::INTEGER AS place,
       id, title, author, category, source, date
FROM articles_gold
QUALIFY place <= 20
