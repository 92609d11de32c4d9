SELECT source,
       count(*) AS gold_rows,
       count(*) FILTER (content IS NULL) AS null_content,
       count(*) FILTER (chars <= 10) AS short_content,
       count(*) FILTER (chars > 10) AS staged,
       count(*) FILTER (chars > 10 AND dateless AND processed_at IS NOT NULL) AS date_fallbacks,
       count(*) FILTER (chars > 10 AND dateless AND processed_at IS NULL) AS undated
FROM (SELECT *, length(trim(content, ' ')) AS chars, date IS NULL OR year(date) > 9999 AS dateless FROM articles_gold)
GROUP BY source
