SELECT object_key, pos, date,
       CASE WHEN date IS NULL THEN 'missing' WHEN parsed_at IS NULL THEN 'invalid' ELSE 'ok' END AS status, parsed_at
FROM ${checked_silver}
