-- Each lot with events, beside the least and greatest event time of the whole table.
SELECT lot_id, min(min(event_time)) OVER () AS first_time, max(max(event_time)) OVER () AS last_time
FROM stored_events
GROUP BY lot_id
