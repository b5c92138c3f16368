SELECT lot_id, slot_kind, count(DISTINCT slot_id) AS reporting_slots, count(so_far_us) AS stays,
       coalesce(sum(so_far_us), 0) / count(DISTINCT slot_id) / (
           SELECT nullif(epoch_us(max(event_time)) - epoch_us(min(event_time)), 0) FROM slot_events
       ) AS utilisation
FROM (SELECT DISTINCT lot_id, slot_id, coalesce(slot_kind, 'unspecified') AS slot_kind FROM slots)
SEMI JOIN slot_events USING (lot_id, slot_id)
LEFT JOIN slot_stays USING (lot_id, slot_id)
GROUP BY lot_id, slot_kind
