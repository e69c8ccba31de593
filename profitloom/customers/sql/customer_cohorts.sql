-- A comparison of the first-order cohorts by size, repeat rate, value and risk.
SELECT cohort_month, count(DISTINCT customer_id) AS customers,
       100 * avg(repeat_customer::INT) AS repeat_rate_pct, avg(order_count) AS avg_orders,
       avg(aov) AS avg_aov, avg(revenue) AS avg_revenue, avg(projected_ltv) AS avg_projected_ltv,
       avg(modeled_return_risk_pct) AS avg_modeled_return_risk_pct
FROM $customer_behavior_enriched
GROUP BY cohort_month
