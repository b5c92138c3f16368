SELECT DISTINCT event_id, event_type, slot_id, lot_id, event_timestamp, occupied FROM located_rows
