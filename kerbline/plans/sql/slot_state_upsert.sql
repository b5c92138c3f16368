SELECT lot_id, slot_id, event_id, event_time, event_type = 'ENTRY' AS occupied,
       CASE WHEN bool_and(added) OVER slot THEN 'inserted' WHEN added THEN 'updated'
           ELSE 'unchanged' END AS change
FROM (
    SELECT *, false AS added FROM stored_events
    UNION ALL BY NAME
    SELECT *, true AS added FROM new_events
)
WINDOW slot AS (PARTITION BY lot_id, slot_id)
QUALIFY row_number() OVER (slot ORDER BY event_time DESC, event_id DESC) = 1
