SELECT CASE grouping(district, lot_id, event_date)
           WHEN 0 THEN 'lot_day' WHEN 1 THEN 'lot' WHEN 3 THEN 'district' ELSE 'total'
       END AS grain,
       district, lot_id, event_date, count(*) AS events, count(*) FILTER (occupied) AS entries,
       count(DISTINCT slot) AS active_slots
FROM (
    SELECT coalesce(district, 'unknown') AS district, lot_id, event_time::DATE AS event_date,
           occupied, [lot_id, slot_id] AS slot
    FROM stored_events
    LEFT JOIN lots USING (lot_id)
)
GROUP BY ROLLUP (district, lot_id, event_date)
HAVING count(*) > 0
