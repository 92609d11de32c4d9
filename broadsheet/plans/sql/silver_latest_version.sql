SELECT id, object_key, pos, title, content, processed_at, count(*) OVER (PARTITION BY id) AS versions
FROM silver_articles
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY processed_at DESC NULLS FIRST, object_key DESC, pos DESC) = 1
    AND title IS NOT NULL AND length(trim(content, ' ')) > 10
