SELECT object_key, written_at, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INTEGER AS pos
FROM ${bronze_files}
