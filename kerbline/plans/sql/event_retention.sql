SELECT lot_id, count(*) FILTER (recent OR is_last) AS live_events,
       count(*) FILTER (NOT recent AND NOT is_last) AS archived_events,
       count(*) FILTER (NOT recent AND is_last) AS kept_for_state,
       min(event_time) FILTER (recent OR is_last) AS oldest_live
FROM (
    SELECT *, event_time >= max(event_time) OVER () - INTERVAL 336 HOUR AS recent,
           event_id IN (SELECT event_id FROM last_events) AS is_last
    FROM stored_events
)
GROUP BY lot_id
