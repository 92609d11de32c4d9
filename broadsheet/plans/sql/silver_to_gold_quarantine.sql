SELECT id, title, author, category, content, source, url, parsed_at AS date, processed_at,
       processing_layer AS processed_by, object_key, pos
FROM ${checked_silver}
WHERE good AND id NOT IN (SELECT id FROM articles_gold)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY object_key, pos) = 1
