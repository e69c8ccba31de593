-- Labor cost per order by supervisor and month, to see whether inefficiency drives cost.
WITH worked AS (
    SELECT ops_month, supervisor, sum(labor_cost)::BIGINT AS labor,
           sum(orders_processed)::BIGINT AS handled,
           sum(avg_pack_time_min * orders_processed)
               / sum(orders_processed) FILTER (avg_pack_time_min IS NOT NULL) AS pack_minutes
    FROM $scan_delimited_log
    WHERE ops_month IS NOT NULL AND supervisor IS NOT NULL AND labor_cost IS NOT NULL
      AND orders_processed > 0
    GROUP BY ALL)
SELECT ops_month, supervisor, labor AS labor_cost, handled AS orders_processed,
       labor / handled AS labor_per_order,
       sum(labor) OVER (PARTITION BY ops_month) / sum(handled) OVER (PARTITION BY ops_month)
           AS month_labor_per_order,
       lag(labor / handled) OVER (PARTITION BY supervisor ORDER BY ops_month)
           AS prior_labor_per_order,
       pack_minutes
FROM worked
