SELECT source, count(DISTINCT id) AS article_count, max(sent_at) AS last_sent_at,
       min(published_at) AS first_article_date, max(published_at) AS last_article_date
FROM (SELECT *, ${feed_date(d.date)} AS published_at FROM ${deliveries} d)
WHERE id IS NOT NULL
GROUP BY source
