-- Haversine distances between lots that are within a hundredth of a degree of latitude (1.1 km).
WITH placed AS (
    SELECT * FROM lots WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.lot_id, b.lot_id AS other_lot_id,
       floor(0.5 + 2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ** 2
       ))))::BIGINT AS distance_m
FROM placed a
JOIN placed b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01 AND a.lot_id <> b.lot_id
