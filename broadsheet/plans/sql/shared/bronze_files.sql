SELECT * REPLACE (
    CASE WHEN len(list_filter(records, lambda record: json_type(record) IS DISTINCT FROM 'OBJECT')) = 0
         THEN records END AS records
)
FROM (
    SELECT *, CASE WHEN ${json_kind(body)} = 'ARRAY' THEN json_extract(body, '$[*]') END AS records
    FROM bronze_objects
)
