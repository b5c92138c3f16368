-- Each slot's last event.
SELECT DISTINCT ON (lot_id, slot_id) * FROM stored_events ORDER BY event_time DESC, event_id DESC
