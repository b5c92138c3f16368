WITH risks AS (
    SELECT lot_id, so_far_us, count(*) AS stays, count(ended_at) AS departures,
           sum(count(*)) OVER (PARTITION BY lot_id ORDER BY so_far_us DESC) AS at_risk
    FROM slot_stays
    GROUP BY lot_id, so_far_us
)
SELECT lot_id, minutes::INT AS after_minutes,
       coalesce(product(1 - departures / at_risk) FILTER (so_far_us <= minutes * 60000000), 1)
           AS survival,
       coalesce(sum(stays) FILTER (so_far_us > minutes * 60000000), 0)::BIGINT AS longer_stays
FROM (SELECT *, unnest([15, 30, 60, 120, 240, 480, 1440])::BIGINT AS minutes FROM risks)
GROUP BY lot_id, minutes
