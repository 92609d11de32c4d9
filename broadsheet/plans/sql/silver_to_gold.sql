SELECT * FROM articles_gold
UNION ALL
SELECT * EXCLUDE (object_key, pos)
FROM ${silver_to_gold_quarantine}
WHERE object_key < ALL (SELECT object_key FROM ${checked_silver} WHERE NOT good)
