-- Each id's first valid record in log order.
SELECT event_id, slot_id, lot_id, event_type, event_time, log_partition, log_offset
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_partition, log_offset) = 1
