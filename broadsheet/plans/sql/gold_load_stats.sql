WITH records AS (
    SELECT object_key, good, id IN (SELECT id FROM articles_gold) AS taken,
           row_number() OVER (PARTITION BY id, good ORDER BY object_key, pos) AS turn
    FROM ${checked_silver}
)
SELECT object_key, count(*) AS processed, count(*) FILTER (NOT good) AS rejected,
       count(*) FILTER (good AND taken) AS already_in_gold,
       count(*) FILTER (good AND NOT taken AND turn = 1) AS inserted,
       count(*) FILTER (good AND NOT taken AND turn > 1) AS repeated
FROM records
GROUP BY object_key
