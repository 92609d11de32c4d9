SELECT * EXCLUDE (sent_at, is_article) FROM ${deliveries} WHERE is_article
