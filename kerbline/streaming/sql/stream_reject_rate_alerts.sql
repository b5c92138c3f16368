SELECT date_trunc('hour', log_time) AS hour_start, count(*) AS records, count(reason) AS rejected,
       count(reason) / count(*) AS reject_share, count(reason) * 10 > count(*) AS alert
FROM checked_records
GROUP BY ALL
