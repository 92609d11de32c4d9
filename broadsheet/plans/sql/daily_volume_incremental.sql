SELECT (CASE WHEN year(date) <= 9999 THEN date ELSE processed_at END)::DATE AS published_date,
       count(*) AS article_count, count(DISTINCT source) AS active_sources, count(object_key) AS added
FROM (FROM articles_gold UNION ALL BY NAME FROM ${silver_to_gold_quarantine})
WHERE length(trim(content, ' ')) > 10 AND published_date IS NOT NULL
GROUP BY published_date
