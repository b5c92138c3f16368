SELECT DISTINCT ON (event_id)
       event_id, slot_id, lot_id, event_type, event_time, log_partition, log_offset
FROM valid_records
JOIN group_positions USING (log_partition)
ANTI JOIN slot_events USING (event_id)
WHERE group_id = 'table-writer' AND log_offset < next_offset
ORDER BY log_partition, log_offset
