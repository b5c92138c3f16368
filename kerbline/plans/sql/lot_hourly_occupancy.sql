WITH clipped AS (
    SELECT lot_id, hour_start, greatest(hour_start, first_time) AS since,
           least(hour_start + INTERVAL 1 HOUR, last_time) AS until
    FROM lot_hours
), summed AS (
    SELECT h.lot_id, hour_start, epoch_us(until) - epoch_us(since) AS overlap_us,
           coalesce(
               sum(epoch_us(least(ended_at, until)) - epoch_us(greatest(started_at, since)))
                   FILTER (started_at IS NOT NULL),
               0
           )::BIGINT AS occupied_us
    FROM clipped h
    LEFT JOIN slot_stays s ON s.lot_id = h.lot_id AND started_at < until
        AND coalesce(ended_at, TIMESTAMP 'infinity') > since
    WHERE since < until
    GROUP BY ALL
)
SELECT lot_id, hour_start, occupied_us, occupied_us / overlap_us AS mean_occupied, capacity,
       occupied_us / overlap_us / capacity AS occupancy_rate
FROM summed
LEFT JOIN lot_capacities USING (lot_id)
