SELECT DISTINCT ON (lot_id, slot_id)
       lot_id, slot_id, event_id, event_type, event_timestamp, occupied,
       count(*) OVER (PARTITION BY lot_id, slot_id) AS records
FROM located_rows
ORDER BY event_timestamp DESC, log_partition DESC, log_offset DESC
