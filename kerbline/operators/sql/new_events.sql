-- The events that ingesting the log adds to the event table.
SELECT * FROM first_records ANTI JOIN slot_events USING (event_id)
