WITH ids (layer, id, source) AS (
    SELECT 'bronze', record ->> 'id', record ->> 'source' FROM ${bronze_elements}
    UNION SELECT 'silver', id, source FROM silver_articles
    UNION SELECT 'gold', id, source FROM articles_gold
)
SELECT source, count(*) FILTER (layer = 'bronze') AS bronze_ids, count(*) FILTER (layer = 'silver') AS silver_ids,
       count(*) FILTER (layer = 'gold') AS gold_ids,
       count(*) FILTER (layer = 'bronze' AND id NOT IN (SELECT id FROM silver_articles WHERE id IS NOT NULL))
           AS not_in_silver,
       count(*) FILTER (layer = 'silver' AND id NOT IN (SELECT id FROM articles_gold)) AS not_in_gold
FROM ids
WHERE id IS NOT NULL
GROUP BY source
