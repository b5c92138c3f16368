WITH arrivals AS (
    SELECT lot_id, timezone(coalesce(z.name, 'UTC'), event_time) AS local_time
    FROM slot_events
    LEFT JOIN lots USING (lot_id)
    LEFT JOIN pg_timezone_names() z ON z.name = time_zone
    WHERE event_type = 'ENTRY'
)
SELECT lot_id, isodow(local_time)::INT AS weekday, hour(local_time)::INT AS local_hour,
       count(*) AS entries, count(*) / sum(count(*)) OVER (PARTITION BY lot_id) AS entry_share
FROM arrivals
GROUP BY 1, 2, 3
