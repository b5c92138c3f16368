WITH views AS (
    SELECT lot_id, midnight, slot_id, last(occupied ORDER BY event_time, event_id) AS is_final,
           coalesce(
               last(occupied ORDER BY event_time, event_id)
                   FILTER (created_at IS NULL OR created_at <= midnight),
               false
           ) AS was_known
    FROM lot_days
    JOIN stored_events USING (lot_id)
    WHERE event_time <= midnight
    GROUP BY ALL
)
SELECT lot_id, midnight AS as_of, count(*) FILTER (was_known) AS known_occupied,
       count(*) FILTER (is_final) AS final_occupied,
       count(*) FILTER (was_known <> is_final) AS restated_slots
FROM views
GROUP BY ALL
HAVING restated_slots > 0
