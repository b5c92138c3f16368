WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER slot + INTERVAL 60 SECOND, true) AS begins,
           occupied <> lag(occupied) OVER slot AS flipped
    FROM stored_events
    WINDOW slot AS (PARTITION BY lot_id, slot_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (
        PARTITION BY lot_id, slot_id ORDER BY event_time, event_id
    ) AS burst
    FROM marked
)
SELECT lot_id, slot_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS events, count(*) FILTER (flipped AND NOT begins) AS flips
FROM numbered
GROUP BY lot_id, slot_id, burst
HAVING count(*) >= 5
