-- The status rows that name a slot and a time.
SELECT * FROM status_rows
WHERE lot_id IS NOT NULL AND slot_id IS NOT NULL AND event_timestamp IS NOT NULL
