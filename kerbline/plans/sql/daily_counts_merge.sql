SELECT lot_id, event_time::DATE AS event_date, count(*) AS events,
       count(*) FILTER (event_type = 'ENTRY') AS entries, count(*) FILTER (added) AS added_events,
       CASE WHEN bool_and(added) THEN 'inserted' WHEN bool_or(added) THEN 'updated'
           ELSE 'unchanged' END AS change
FROM (
    SELECT lot_id, event_time, event_type, false AS added FROM stored_events
    UNION ALL
    SELECT lot_id, event_time, event_type, true FROM new_events
)
GROUP BY ALL
