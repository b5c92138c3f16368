-- Each reporting lot with the start of every hour of the history.
SELECT *, unnest(generate_series(date_trunc('hour', first_time), last_time, INTERVAL 1 HOUR))
           AS hour_start
FROM reporting_lots
