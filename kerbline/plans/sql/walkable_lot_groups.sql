WITH RECURSIVE reach AS (
    SELECT lot_id, lot_id AS reached FROM lots
    UNION
    SELECT reach.lot_id, other_lot_id
    FROM reach
    JOIN lot_distances d ON d.lot_id = reached AND distance_m <= 300
)
SELECT reach.lot_id, min(reached) AS group_lot_id, count(*) AS group_lots,
       coalesce(sum(capacity), 0)::BIGINT AS group_capacity
FROM reach
LEFT JOIN lot_capacities c ON c.lot_id = reached
GROUP BY reach.lot_id
