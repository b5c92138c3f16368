-- Parking stays. so_far_us runs to the table's newest event for a stay that is open.
SELECT first_event_id AS entry_event_id, lot_id, slot_id, valid_from AS started_at, end_event_id,
       end_type, valid_to AS ended_at, epoch_us(valid_to) - epoch_us(valid_from) AS duration_us,
       events - 1 AS repeated_entries,
       epoch_us(coalesce(valid_to, (SELECT max(event_time) FROM stored_events)))
           - epoch_us(valid_from) AS so_far_us
FROM slot_runs
WHERE occupied
