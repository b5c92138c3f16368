SELECT lot_id, slot_id, count(event_time) AS events, max(event_time) AS last_event_time,
       CASE
           WHEN count(listed) = 0 THEN 'unlisted'
           WHEN count(event_time) = 0 THEN 'never_reported'
           WHEN max(event_time) < (SELECT max(event_time) FROM stored_events) - INTERVAL 72 HOUR
               THEN 'silent'
           ELSE 'active'
       END AS finding,
       lot_id IN (SELECT lot_id FROM lots) AS lot_listed
FROM (
    SELECT lot_id, slot_id, event_time FROM stored_events
    UNION ALL BY NAME
    SELECT lot_id, slot_id, true AS listed FROM slots
)
GROUP BY lot_id, slot_id
