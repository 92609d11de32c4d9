SELECT object_key, pos, nullif(regexp_extract(object_key, '(?:^|/)(batch|streaming)_[^/]*$', 1), '') AS run_kind,
       record ->> 'id' AS id, record ->> 'title' AS title, record ->> 'author' AS author, record ->> 'date' AS date,
       record ->> 'category' AS category, record ->> 'content' AS content, record ->> 'source' AS source,
       record ->> 'url' AS url
FROM ${bronze_elements}
