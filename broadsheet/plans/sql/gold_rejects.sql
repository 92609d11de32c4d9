SELECT object_key, pos, unnest(reasons) AS rule, id FROM ${checked_silver}
