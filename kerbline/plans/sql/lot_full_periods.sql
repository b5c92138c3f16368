WITH flagged AS (
    SELECT *, occupied_slots >= capacity AS is_full,
           min(changed_at) FILTER (occupied_slots < capacity) OVER (
               PARTITION BY lot_id ORDER BY changed_at DESC
           ) AS full_until
    FROM occupancy_changes
    JOIN lot_capacities USING (lot_id)
)
SELECT lot_id, min(changed_at) AS full_from, full_until,
       epoch_us(full_until) - epoch_us(min(changed_at)) AS duration_us, capacity
FROM flagged
WHERE is_full
GROUP BY lot_id, full_until, capacity
