WITH RECURSIVE observed AS (
    SELECT h.lot_id, coalesce(occupied_slots, 0) AS occupied,
           lead(coalesce(occupied_slots, 0)) OVER (PARTITION BY h.lot_id ORDER BY hour_start)
               AS successor
    FROM lot_hours h
    ASOF LEFT JOIN occupancy_changes c ON c.lot_id = h.lot_id AND hour_start >= changed_at
    WHERE hour_start >= first_time
), moves AS (
    SELECT lot_id, occupied, successor,
           count(*) / sum(count(*)) OVER (PARTITION BY lot_id, occupied) AS move_share
    FROM observed
    WHERE successor IS NOT NULL
    GROUP BY lot_id, occupied, successor
), chances AS (
    SELECT lot_id, 0 AS hours_ahead, occupied, 1::DOUBLE AS chance
    FROM observed
    WHERE successor IS NULL
    UNION ALL
    SELECT lot_id, hours_ahead + 1, coalesce(successor, occupied),
           sum(chance * coalesce(move_share, 1))
    FROM chances
    LEFT JOIN moves USING (lot_id, occupied)
    WHERE hours_ahead < 6
    GROUP BY ALL
)
SELECT lot_id, hours_ahead, sum(chance * occupied) AS expected_occupied,
       sum(chance * (occupied >= capacity)::INT) AS full_chance
FROM chances
LEFT JOIN lot_capacities USING (lot_id)
WHERE hours_ahead > 0
GROUP BY ALL
