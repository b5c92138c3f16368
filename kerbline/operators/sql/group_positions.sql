-- Where each reader group stands in each partition.
SELECT DISTINCT ON (group_id, log_partition) group_id, log_partition, next_offset
FROM group_offsets
ORDER BY committed_at DESC, next_offset DESC
