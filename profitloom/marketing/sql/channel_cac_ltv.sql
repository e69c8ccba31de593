-- Each channel's acquisition cost against the projected value of its customers.
SELECT channel, total_ad_spend, count(DISTINCT buyer_id) AS new_customers,
       avg(projected_ltv) AS avg_projected_ltv,
       total_ad_spend / nullif(new_customers, 0) AS cac,
       CASE WHEN cac > 1e-9 THEN avg_projected_ltv / cac END AS ltv_to_cac
FROM $spend_mix LEFT JOIN $flat_profiles ON channel = utm_medium
GROUP BY channel, total_ad_spend
