SELECT * FROM (
    SELECT event_id,
           CASE
               WHEN s.event_id IS NULL THEN 'log_only'
               WHEN f.event_id IS NULL THEN CASE
                   WHEN created_at >= (SELECT min(log_time) FROM log_records) THEN 'table_only'
               END
               WHEN s.slot_id <> f.slot_id OR s.lot_id <> f.lot_id OR s.event_type <> f.event_type
                   OR s.event_time <> f.event_time THEN 'differs'
           END AS finding,
           nullif(concat_ws(
               ',',
               CASE WHEN s.slot_id <> f.slot_id THEN 'slot_id' END,
               CASE WHEN s.lot_id <> f.lot_id THEN 'lot_id' END,
               CASE WHEN s.event_type <> f.event_type THEN 'event_type' END,
               CASE WHEN s.event_time <> f.event_time THEN 'event_time' END
           ), '') AS fields,
           log_partition, log_offset
    FROM first_records f
    FULL JOIN stored_events s USING (event_id)
)
WHERE finding IS NOT NULL
