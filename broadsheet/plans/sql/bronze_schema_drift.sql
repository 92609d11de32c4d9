WITH records AS (
    SELECT *, ['id', 'title', 'author', 'date', 'category', 'content', 'source', 'url'] AS wanted
    FROM ${bronze_elements}
),
members AS (SELECT *, unnest(list_distinct(json_keys(record) || wanted)) AS field FROM records)
SELECT field,
       CASE json_type(record, '/' || field)
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'number'
           WHEN 'UBIGINT' THEN 'number'
           WHEN 'DOUBLE' THEN 'number'
           ELSE coalesce(lower(json_type(record, '/' || field)), 'missing')
       END AS json_type,
       list_contains(wanted, field) AS expected,
       count(*) AS records, count(DISTINCT object_key) AS files, min(written_at) AS first_written_at
FROM members
GROUP BY ALL
