-- Customers, orders and revenue per month and channel, before any rounding.
SELECT order_month, acq_channel, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT order_id) AS total_orders, coalesce(sum(line_revenue), 0) AS total_revenue,
       avg(projected_ltv) AS avg_projected_ltv,
       total_revenue / nullif(total_orders, 0) AS avg_order_value
FROM $build_master
WHERE acq_channel IS NOT NULL
GROUP BY order_month, acq_channel
