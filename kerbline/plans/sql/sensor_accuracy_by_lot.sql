WITH answered AS (
    SELECT c.lot_id, c.seen_occupied, arg_max(e.occupied, (e.event_time, e.event_id)) AS occupied
    FROM slot_checks c
    JOIN stored_events e ON e.lot_id = c.lot_id AND e.slot_id = c.slot_id
     AND epoch_us(e.event_time) <= epoch_us(c.checked_at)
    WHERE c.seen_occupied IS NOT NULL
    GROUP BY c.check_id, c.lot_id, c.seen_occupied
), counted AS (
    SELECT lot_id, count(*) AS checks,
           count(*) FILTER (occupied AND NOT seen_occupied) AS falsely_occupied,
           count(*) FILTER (seen_occupied AND NOT occupied) AS falsely_free,
           avg((occupied = seen_occupied)::INT) AS accuracy
    FROM answered
    GROUP BY lot_id
)
SELECT *, (
    accuracy + 1.96 ** 2 / (2 * checks)
    - 1.96 * sqrt(accuracy * (1 - accuracy) / checks + 1.96 ** 2 / (4 * checks * checks))
) / (1 + 1.96 ** 2 / checks) AS least_accuracy
FROM counted
