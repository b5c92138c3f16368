SELECT lot_id, changed_at::DATE AS event_date, max(occupied_slots) AS peak_occupied,
       min(occupied_slots) AS low_occupied,
       first(changed_at ORDER BY occupied_slots DESC, changed_at) AS peak_at
FROM (
    SELECT lot_id, changed_at, occupied_slots FROM occupancy_changes
    UNION ALL
    SELECT d.lot_id, midnight, coalesce(occupied_slots, 0)
    FROM lot_days d
    ASOF LEFT JOIN occupancy_changes c ON c.lot_id = d.lot_id AND midnight >= changed_at
)
GROUP BY ALL
