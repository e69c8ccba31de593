-- Labor, rent, orders, incidents and handling times of the warehouse per month.
SELECT ops_month,
       coalesce(sum(labor_cost), 0)::BIGINT AS total_labor_cost,
       max(warehouse_rent) AS warehouse_rent,
       coalesce(sum(orders_processed), 0)::BIGINT AS total_orders_processed,
       coalesce(sum(incidents), 0)::BIGINT AS total_incidents,
       avg(error_rate) AS avg_error_rate,
       avg(avg_pick_time_min) AS avg_pick_time_min,
       avg(avg_pack_time_min) AS avg_pack_time_min
FROM $scan_delimited_log
WHERE ops_month IS NOT NULL
GROUP BY ops_month
