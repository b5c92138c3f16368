-- Each listed lot's number of different slots.
SELECT lot_id, count(DISTINCT slot_id) AS capacity FROM slots GROUP BY lot_id
