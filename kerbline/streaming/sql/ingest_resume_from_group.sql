SELECT DISTINCT ON (event_id)
       event_id, slot_id, lot_id, event_type, event_time, v.log_partition, log_offset
FROM valid_records v
LEFT JOIN group_positions p ON p.log_partition = v.log_partition AND group_id = 'table-writer'
ANTI JOIN slot_events USING (event_id)
WHERE coalesce(log_offset >= next_offset, true)
ORDER BY v.log_partition, log_offset
