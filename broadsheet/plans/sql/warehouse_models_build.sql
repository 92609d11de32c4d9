SELECT 'mart_articles_by_source' AS model, source AS group_value, article_count, NULL::BIGINT AS source_count,
       last_ingested_at AS latest_at
FROM ${mart_articles_by_source}
UNION ALL
SELECT 'mart_articles_by_category', category, article_count, source_count, last_ingested_at
FROM ${mart_articles_by_category}
UNION ALL
SELECT 'mart_daily_volume', published_date::VARCHAR, article_count, active_sources, NULL FROM ${mart_daily_volume}
UNION ALL
SELECT 'mart_top_authors', author, article_count, sources_written_for, latest_article_date FROM ${mart_top_authors}
