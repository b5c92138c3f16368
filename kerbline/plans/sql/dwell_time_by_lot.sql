SELECT lot_id, count(duration_us) AS closed_stays, count(*) - count(duration_us) AS open_stays,
       avg(duration_us) AS mean_us,
       list_sort(list(duration_us))[ceil(0.5 * count(duration_us))::BIGINT] AS p50_us,
       list_sort(list(duration_us))[ceil(0.9 * count(duration_us))::BIGINT] AS p90_us,
       max(duration_us) AS max_us
FROM slot_stays
GROUP BY lot_id
