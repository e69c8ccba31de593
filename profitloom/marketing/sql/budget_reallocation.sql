-- The savings from moving a quarter of the least efficient channel's spend to the best.
SELECT coalesce(worst.channel, 'N/A') AS worst_channel,
       coalesce(best.channel, 'N/A') AS best_channel,
       coalesce(0.25 * worst.total_ad_spend, 0) AS moved_spend,
       moved_spend * greatest(worst.cac - best.cac, 0) / greatest(worst.cac, 1e-9)
           AS marketing_savings,
       100 * marketing_savings
           / greatest((SELECT sum(actual_net_revenue) FROM $first_filings), 1e-9)
           AS margin_uplift_pts
FROM $extreme_channels
