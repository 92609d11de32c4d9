SELECT id, source, url, title, processed_at,
       count(*) OVER article AS copies, min(processed_at) OVER article AS first_processed_at
FROM articles_gold
WHERE length(trim(content, ' ')) > 10
WINDOW article AS (PARTITION BY source, url, CASE WHEN coalesce(url, '') = '' THEN id END)
QUALIFY row_number() OVER (article ORDER BY processed_at DESC NULLS FIRST, id DESC) = 1
