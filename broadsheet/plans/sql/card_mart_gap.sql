WITH staged AS ${stg_articles},
labels (dimension, label, on_card) AS (
    SELECT 'source', source, true FROM articles_gold
    UNION ALL SELECT 'category', category, true FROM articles_gold
    UNION ALL SELECT 'day', date::DATE::VARCHAR, true FROM articles_gold
    UNION ALL SELECT 'source', source, false FROM staged
    UNION ALL SELECT 'category', category, false FROM staged
    UNION ALL SELECT 'day', published_at::DATE::VARCHAR, false FROM staged WHERE published_at IS NOT NULL
)
SELECT dimension, label, count(*) FILTER (on_card) AS card_count, count(*) FILTER (NOT on_card) AS mart_count,
       card_count - mart_count AS difference
FROM labels
GROUP BY dimension, label
HAVING difference <> 0
