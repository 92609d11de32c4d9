SELECT source, date_trunc('month', processed_at)::DATE AS processed_month,
       count(*) AS articles,
       count(*) FILTER (no_title) AS default_titles,
       count(*) FILTER (no_author) AS default_authors,
       count(*) FILTER (no_category) AS default_categories,
       count(*) FILTER (no_url) AS missing_urls,
       count(*) FILTER (date IS NULL) AS missing_dates,
       count(*) FILTER (NOT (no_title OR no_author OR no_category OR no_url OR date IS NULL)) AS complete
FROM (
    SELECT *,
           trim(title, ' ') IN ('', 'Sans titre') AS no_title,
           coalesce(trim(author, ' '), '') IN ('', coalesce(trim(source, ' '), '')) AS no_author,
           coalesce(trim(category, ' '), '') IN ('', 'General') AS no_category,
           coalesce(trim(url, ' '), '') = '' AS no_url
    FROM articles_gold
)
GROUP BY source, processed_month
