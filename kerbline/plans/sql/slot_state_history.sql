SELECT lot_id, slot_id, version, occupied, first_event_id, valid_from, valid_to, events
FROM slot_runs
