SELECT 'total_articles' AS card, NULL::VARCHAR AS label, article_count FROM ${card_total_articles}
UNION ALL SELECT 'by_category', category, article_count FROM ${card_by_category}
UNION ALL SELECT 'by_source', source, article_count FROM ${card_by_source}
UNION ALL SELECT 'top_authors', author, article_count FROM ${card_top_authors}
UNION ALL SELECT 'over_time', article_date::VARCHAR, article_count FROM ${card_daily_volume}
UNION ALL SELECT 'latest_articles', id, 1 FROM ${card_latest_articles}
