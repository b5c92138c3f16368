WITH states AS (
    SELECT DISTINCT ON (lot_id, slot_id) lot_id, slot_id, occupied
    FROM (
        SELECT * FROM located_rows
        UNION ALL BY NAME
        SELECT lot_id, slot_id, event_time AS event_timestamp, occupied FROM last_events
    )
    ORDER BY event_timestamp DESC, log_partition DESC NULLS LAST, log_offset DESC
)
SELECT lot_id, district, count(*) AS capacity, count(*) FILTER (occupied) AS occupied_slots,
       count(*) FILTER (NOT occupied) AS free_slots,
       count(*) FILTER (occupied IS NULL) AS unknown_slots
FROM (SELECT DISTINCT lot_id, slot_id FROM slots)
LEFT JOIN states USING (lot_id, slot_id)
LEFT JOIN lots USING (lot_id)
GROUP BY ALL
