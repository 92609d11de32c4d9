SELECT consumer_group, partition_no, next_offset
FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY consumer_group, partition_no ORDER BY committed_at DESC, commit_id DESC) = 1
