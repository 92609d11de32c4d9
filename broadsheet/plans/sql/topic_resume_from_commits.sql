SELECT DISTINCT partition_no, msg_offset, id, title, source
FROM ${deliveries} LEFT JOIN (FROM ${positions} WHERE consumer_group = 'bronze-writer') USING (partition_no)
WHERE is_article AND (next_offset IS NULL OR msg_offset >= next_offset)
