-- A comparison of the buyers that each channel won in each month.
SELECT cohort_month, acquisition_channel, count(DISTINCT customer_id) AS customers,
       avg(order_count) AS avg_orders, avg(revenue) AS avg_revenue,
       avg(projected_ltv) AS avg_projected_ltv
FROM $customer_behavior_enriched
WHERE acquisition_channel IS NOT NULL
GROUP BY cohort_month, acquisition_channel
