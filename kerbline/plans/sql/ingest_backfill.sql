SELECT * FROM first_records
