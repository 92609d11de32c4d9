WITH staged AS ${stg_articles},
by_source AS ${mart_articles_by_source},
by_category AS ${mart_articles_by_category},
daily AS ${mart_daily_volume},
authors AS ${mart_top_authors}
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stg_articles', 'article_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM staged GROUP BY article_id HAVING count(article_id) > 1))),
    ('stg_articles', 'article_id', 'not_null', (SELECT count(*) FROM staged WHERE article_id IS NULL)),
    ('stg_articles', 'title', 'not_null', (SELECT count(*) FROM staged WHERE title IS NULL)),
    ('stg_articles', 'source', 'not_null', (SELECT count(*) FROM staged WHERE source IS NULL)),
    ('stg_articles', 'content', 'not_null', (SELECT count(*) FROM staged WHERE content IS NULL)),
    ('stg_articles', 'source', 'accepted_values',
        (SELECT count(DISTINCT source) FROM staged WHERE source NOT IN (SELECT source FROM feed_sources))),
    ('mart_articles_by_source', 'source', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM by_source GROUP BY source HAVING count(source) > 1))),
    ('mart_articles_by_source', 'source', 'not_null', (SELECT count(*) - count(source) FROM by_source)),
    ('mart_articles_by_source', 'article_count', 'not_null', (SELECT count(*) - count(article_count) FROM by_source)),
    ('mart_articles_by_category', 'category', 'not_null', (SELECT count(*) - count(category) FROM by_category)),
    ('mart_articles_by_category', 'article_count', 'not_null',
        (SELECT count(*) - count(article_count) FROM by_category)),
    ('mart_daily_volume', 'published_date', 'not_null', (SELECT count(*) - count(published_date) FROM daily)),
    ('mart_daily_volume', 'article_count', 'not_null', (SELECT count(*) - count(article_count) FROM daily)),
    ('mart_top_authors', 'author', 'not_null', (SELECT count(*) - count(author) FROM authors)),
    ('mart_top_authors', 'article_count', 'not_null', (SELECT count(*) - count(article_count) FROM authors))
) AS tests (model, column_name, test, failures)
