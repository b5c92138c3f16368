-- The records that the event table accepts, repeated ids included.
SELECT * FROM checked_records WHERE reason IS NULL
