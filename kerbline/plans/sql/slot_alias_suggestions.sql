SELECT r.lot_id, r.slot_id, r.events, s.lot_id AS listed_lot_id, s.slot_id AS listed_slot_id,
       count(*) OVER (PARTITION BY r.lot_id, r.slot_id) AS candidates
FROM (
    SELECT lot_id, slot_id, count(*) AS events
    FROM slot_events ANTI JOIN slots USING (lot_id, slot_id)
    GROUP BY ALL
) r
JOIN (SELECT DISTINCT lot_id, slot_id FROM slots) s
  ON lower(trim(s.lot_id, ' ')) = lower(trim(r.lot_id, ' '))
 AND lower(trim(s.slot_id, ' ')) = lower(trim(r.slot_id, ' '))
QUALIFY row_number() OVER (PARTITION BY r.lot_id, r.slot_id ORDER BY s.lot_id, s.slot_id) = 1
