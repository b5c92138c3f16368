SELECT lot_id, from_type, event_type AS to_type, count(*) AS pairs,
       count(DISTINCT slot_id) AS slots, count(*) FILTER (tied) AS tied_pairs,
       (from_type = 'ENTRY') <> (event_type = 'ENTRY') AS changes_state
FROM (
    SELECT *, lag(event_type) OVER slot AS from_type, lag(event_time) OVER slot = event_time AS tied
    FROM stored_events
    WINDOW slot AS (PARTITION BY lot_id, slot_id ORDER BY event_time, event_id)
)
WHERE from_type IS NOT NULL
GROUP BY ALL
