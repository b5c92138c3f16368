SELECT lot_id,
       (row_number() OVER (lot ORDER BY stays DESC, occupied_us DESC, slot_id))::INT AS place,
       slot_id, stays, occupied_us, stays / sum(stays) OVER lot AS stay_share
FROM (
    SELECT lot_id, slot_id, count(*) AS stays, sum(so_far_us)::BIGINT AS occupied_us
    FROM slot_stays
    GROUP BY ALL
)
WINDOW lot AS (PARTITION BY lot_id)
QUALIFY place <= 3
