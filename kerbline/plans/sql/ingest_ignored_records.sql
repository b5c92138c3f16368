SELECT v.log_partition, v.log_offset, event_id, k.outcome, k.kept_partition, k.kept_offset,
       (v.slot_id, v.lot_id, v.event_type, v.event_time)
           <> (k.slot_id, k.lot_id, k.event_type, k.event_time) AS conflicts
FROM valid_records v
JOIN (
    SELECT event_id, slot_id, lot_id, event_type, event_time, 'duplicate' AS outcome,
           log_partition AS kept_partition, log_offset AS kept_offset
    FROM new_events
    UNION ALL
    SELECT event_id, slot_id, lot_id, event_type, event_time, 'already_stored', NULL, NULL
    FROM stored_events
) k USING (event_id)
WHERE k.kept_offset IS NULL OR (v.log_partition, v.log_offset) <> (k.kept_partition, k.kept_offset)
