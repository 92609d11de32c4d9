-- DuckDB lets trailing commas and NaN pass, which JSON does not.
CASE WHEN json_valid(ARGUMENT)
      AND NOT regexp_matches(regexp_replace(ARGUMENT, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|NaN|Infinity')
     THEN json_type(ARGUMENT) END
