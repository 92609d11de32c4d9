WITH versions AS (
    SELECT *, true AS stored FROM articles_gold
    UNION ALL BY NAME
    SELECT id, title, author, category, content, source, url, parsed_at AS date, processed_at,
           processing_layer AS processed_by, false AS stored, object_key, pos
    FROM ${checked_silver}
    WHERE good
)
SELECT * EXCLUDE (stored, object_key, pos),
       CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY id) THEN 'updated' ELSE 'inserted' END
           AS action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY processed_at DESC NULLS FIRST, stored DESC, object_key DESC, pos DESC
) = 1
