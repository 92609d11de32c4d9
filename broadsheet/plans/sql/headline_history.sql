WITH scrapes AS (
    SELECT source, url, id, processed_at, trim(title, ' ') AS headline,
           headline IS DISTINCT FROM lag(headline) OVER (PARTITION BY source, url ORDER BY processed_at, id) AS changed
    FROM articles_gold
    WHERE source IS NOT NULL AND processed_at IS NOT NULL AND url <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY source, url ORDER BY processed_at, id)::INTEGER AS version_no
    FROM scrapes
)
SELECT source, url, version_no, headline AS title, min(processed_at) AS valid_from,
       lead(min(processed_at)) OVER (PARTITION BY source, url ORDER BY version_no) AS valid_to, count(*) AS scrapes
FROM numbered
GROUP BY source, url, version_no, headline
