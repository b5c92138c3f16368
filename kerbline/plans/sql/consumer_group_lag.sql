WITH readers AS (
    SELECT group_id, unnest((SELECT list(DISTINCT log_partition) FROM event_log)) AS log_partition
    FROM (SELECT DISTINCT group_id FROM group_offsets)
)
SELECT group_id, log_partition, next_offset, max(log_offset) + 1 AS end_offset,
       count(*) FILTER (coalesce(log_offset >= next_offset, true)) AS unread_records,
       min(log_time) FILTER (coalesce(log_offset >= next_offset, true)) AS oldest_unread,
       coalesce(next_offset < min(log_offset), false) AS fell_off
FROM readers
LEFT JOIN group_positions USING (group_id, log_partition)
JOIN log_records USING (log_partition)
GROUP BY group_id, log_partition, next_offset
