SELECT entry_event_id, lot_id, slot_id, started_at, started_at + INTERVAL 24 HOUR AS due_at
FROM slot_stays
WHERE so_far_us > 86400000000
