-- The lifetime value projected at signup against the revenue that customers really brought.
SELECT utm_medium AS acquisition_channel, tier AS customer_tier, count(*) AS profile_count,
       count(customer_id) AS buying_profiles, avg(projected_ltv) AS avg_projected_ltv,
       avg(coalesce(revenue, 0)) AS avg_realized_revenue,
       avg(abs(projected_ltv - coalesce(revenue, 0))) AS mean_absolute_error
FROM $flat_profiles LEFT JOIN $customer_purchase_behavior ON buyer_id = customer_id
WHERE utm_medium IS NOT NULL AND tier IS NOT NULL AND projected_ltv IS NOT NULL
GROUP BY utm_medium, tier
