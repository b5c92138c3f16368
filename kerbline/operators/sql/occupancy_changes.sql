-- Each lot's occupancy at every instant at which it changes.
SELECT lot_id, changed_at,
       (sum(sum(step)) OVER (PARTITION BY lot_id ORDER BY changed_at))::BIGINT AS occupied_slots,
       sum(step)::BIGINT AS delta
FROM (
    SELECT lot_id, started_at AS changed_at, 1 AS step FROM slot_stays
    UNION ALL
    SELECT lot_id, ended_at, -1 FROM slot_stays WHERE ended_at IS NOT NULL
)
GROUP BY lot_id, changed_at
HAVING sum(step) <> 0
