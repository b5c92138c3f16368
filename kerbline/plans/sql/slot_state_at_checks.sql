SELECT DISTINCT ON (check_id)
       check_id, event_id, epoch_us(checked_at) - epoch_us(event_time) AS age_us, occupied,
       occupied = seen_occupied AS agrees
FROM slot_checks c
LEFT JOIN stored_events e
    ON c.lot_id = e.lot_id AND c.slot_id = e.slot_id
   AND epoch_us(event_time) <= epoch_us(checked_at)
ORDER BY event_time DESC, event_id DESC
