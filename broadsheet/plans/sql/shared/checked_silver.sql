SELECT *, len(reasons) = 0 AS good
FROM (
    SELECT *,
           list_filter([
               CASE WHEN id IS NULL THEN 'id_null' END,
               CASE WHEN title IS NULL THEN 'title_null' END,
               CASE WHEN length(id) > 255 THEN 'id_too_long' END,
               CASE WHEN length(author) > 255 THEN 'author_too_long' END,
               CASE WHEN length(category) > 100 THEN 'category_too_long' END,
               CASE WHEN length(source) > 100 THEN 'source_too_long' END,
               CASE WHEN length(processing_layer) > 100 THEN 'processed_by_too_long' END,
               CASE WHEN date IS NOT NULL AND parsed_at IS NULL THEN 'date_invalid' END
           ], lambda reason: reason IS NOT NULL) AS reasons
    FROM (SELECT *, ${feed_date(s.date)} AS parsed_at FROM silver_articles s)
)
