SELECT lot_id, time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(back) AS window_start,
       count(DISTINCT (slot_id, event_timestamp)) AS arrivals
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM located_rows WHERE occupied)
GROUP BY ALL
