-- One commit per group, partition and instant: the one with the greatest offset.
SELECT group_id, log_partition, make_timestamp(epoch_us(committed_at)) AS committed_at,
       max(next_offset) AS next_offset
FROM group_offsets
GROUP BY ALL
