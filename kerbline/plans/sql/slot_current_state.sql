SELECT lot_id, slot_id, event_id, event_type, event_time, e.occupied,
       max(valid_from) AS state_since, sum(r.events)::BIGINT AS events
FROM last_events e
JOIN slot_runs r USING (lot_id, slot_id)
GROUP BY ALL
