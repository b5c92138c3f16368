SELECT * FROM (
    SELECT log_partition, log_offset,
           unnest(['event_id', 'timestamp', 'slot_id', 'lot_id', 'event_type']) AS field,
           unnest([sent_id, sent_time, sent_slot, sent_lot, sent_type]) AS sent,
           unnest([
               event_id, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), slot_id, lot_id,
               event_type
           ]) AS "stored"
    FROM valid_records
)
WHERE sent <> "stored"
