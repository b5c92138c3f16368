-- The event table, with its times on the UTC clock.
SELECT event_id, slot_id, lot_id, event_type,
       make_timestamp(epoch_us(event_time)) AS event_time,
       make_timestamp(epoch_us(created_at)) AS created_at,
       event_type = 'ENTRY' AS occupied
FROM slot_events
