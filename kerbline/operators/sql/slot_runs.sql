-- The maximal runs of a slot's events with the same occupied flag.
WITH marked AS (
    SELECT *, occupied IS DISTINCT FROM lag(occupied) OVER (
        PARTITION BY lot_id, slot_id ORDER BY event_time, event_id
    ) AS begins
    FROM stored_events
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (
        PARTITION BY lot_id, slot_id ORDER BY event_time, event_id
    ) AS version
    FROM marked
), runs AS (
    SELECT lot_id, slot_id, version, occupied, count(*) AS events, min(event_time) AS valid_from,
           min(event_id) FILTER (begins) AS first_event_id,
           min(event_type) FILTER (begins) AS first_type
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER slot AS valid_to, lead(first_event_id) OVER slot AS end_event_id,
       lead(first_type) OVER slot AS end_type
FROM runs
WINDOW slot AS (PARTITION BY lot_id, slot_id ORDER BY version)
