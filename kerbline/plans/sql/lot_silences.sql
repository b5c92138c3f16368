WITH counted AS (
    SELECT h.lot_id, hour_start, isodow(hour_start) >= 6 AS is_weekend, count(event_id) AS events
    FROM lot_hours h
    LEFT JOIN stored_events e ON e.lot_id = h.lot_id AND date_trunc('hour', event_time) = hour_start
    GROUP BY ALL
), service AS (
    SELECT lot_id, isodow(event_time) >= 6 AS is_weekend, count(DISTINCT event_time::DATE) AS days
    FROM stored_events
    GROUP BY ALL
), silent AS (
    SELECT *,
           coalesce(sum(events) OVER (PARTITION BY lot_id, hour(hour_start), is_weekend) / days, 0)
               AS usual
    FROM counted LEFT JOIN service USING (lot_id, is_weekend)
    QUALIFY events = 0 AND sum(events) OVER (PARTITION BY lot_id ORDER BY hour_start) >= 10
), runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY lot_id ORDER BY hour_start))
               AS run
    FROM silent
)
SELECT lot_id, min(hour_start) AS silent_from, max(hour_start) + INTERVAL 1 HOUR AS silent_until,
       round(sum(usual), 6) AS usual_events
FROM runs
GROUP BY lot_id, run
HAVING usual_events >= 10
