SELECT id, if(starts_with(object_key, 'cleaned_news/streaming_'), 1, 2) AS load_no, object_key, pos, title
FROM ${checked_silver}
WHERE good AND id NOT IN (SELECT id FROM articles_gold)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_no, object_key, pos) = 1
