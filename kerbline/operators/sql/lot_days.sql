-- Each reporting lot with the midnight of every day of the history.
SELECT *, unnest(generate_series(first_time::DATE::TIMESTAMP, last_time, INTERVAL 1 DAY))
           AS midnight
FROM reporting_lots
