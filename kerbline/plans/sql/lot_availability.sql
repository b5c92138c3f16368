SELECT lot_id, slot_kind, count(*) AS listed_slots, count(*) FILTER (occupied) AS occupied_slots,
       count(*) FILTER (NOT occupied) AS free_slots,
       count(*) FILTER (occupied IS NULL) AS unknown_slots
FROM (SELECT DISTINCT lot_id, slot_id, coalesce(slot_kind, 'unspecified') AS slot_kind FROM slots)
LEFT JOIN last_events USING (lot_id, slot_id)
GROUP BY ALL
