SELECT object_key, if(action = 'unreadable', object_key, archive_key) AS final_key,
       coalesce(records, (SELECT count(*) FROM silver_articles s WHERE s.object_key = silver_key)) AS silver_records
FROM ${bronze_object_plan}
WHERE action <> 'ignore'
