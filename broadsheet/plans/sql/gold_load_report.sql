SELECT object_key, count(*) AS processed, count(new.id) AS inserted, count(*) - count(new.id) AS skipped
FROM silver_articles LEFT JOIN ${silver_to_gold_quarantine} AS new USING (object_key, pos)
WHERE object_key < ALL (SELECT object_key FROM ${checked_silver} WHERE NOT good)
GROUP BY object_key
