WITH daily AS (
    SELECT d.lot_id, midnight::DATE AS event_date, count(event_id) AS entries
    FROM lot_days d
    LEFT JOIN stored_events e
        ON e.lot_id = d.lot_id AND event_time::DATE = midnight::DATE AND occupied
    GROUP BY ALL
)
SELECT *, avg(entries) OVER week AS baseline, greatest(stddev_pop(entries) OVER week, 1) AS spread,
       (entries - baseline) / spread AS score
FROM daily
WINDOW week AS (PARTITION BY lot_id ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER week = 7
