SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (NOT is_article) AS undecodable,
       count(*) FILTER (is_article AND id IS NULL) AS null_ids,
       count(*) FILTER (is_article AND title IS NULL) AS null_titles,
       count(*) FILTER (is_article AND source IS NULL) AS null_sources,
       count(*) FILTER (is_article AND content IS NULL) AS null_contents,
       count(source) FILTER (source NOT IN (SELECT source FROM feed_sources)) AS unknown_sources
FROM ${deliveries}
GROUP BY hour_start
