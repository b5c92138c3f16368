SELECT lot_id,
       (row_number() OVER (PARTITION BY lot_id ORDER BY distance_m, other_lot_id))::INT AS place,
       other_lot_id, distance_m, free_slots
FROM lot_distances
JOIN (
    SELECT lot_id AS other_lot_id, count(*) AS free_slots
    FROM last_events
    WHERE NOT occupied
    GROUP BY lot_id
) USING (other_lot_id)
WHERE distance_m <= 1000
QUALIFY place <= 3
