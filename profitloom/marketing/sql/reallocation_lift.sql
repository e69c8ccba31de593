-- The extra customers and revenue from moving a fifth of the worst channel's spend.
WITH worth AS (
    SELECT acquisition_channel, avg(revenue) AS mean_revenue
    FROM $customer_behavior_enriched
    GROUP BY ALL)
SELECT worst.channel AS worst_channel, best.channel AS best_channel,
       0.20 * worst.total_ad_spend AS moved_spend,
       moved_spend / worst.cac AS customers_if_kept, moved_spend / best.cac AS customers_if_moved,
       customers_if_moved - customers_if_kept AS customer_lift,
       0.05 * customer_lift AS low_customers, 0.20 * customer_lift AS high_customers,
       low_customers * mean_revenue AS low_revenue, high_customers * mean_revenue AS high_revenue
FROM $extreme_channels LEFT JOIN worth ON acquisition_channel = best.channel
WHERE best IS NOT NULL
