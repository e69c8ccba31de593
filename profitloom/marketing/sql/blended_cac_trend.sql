-- Monthly acquisition cost over all channels, and the share won through efficient ones.
SELECT month_key, sum(spend) AS spend, sum(new_customers)::BIGINT AS new_customers,
       sum(spend) / nullif(sum(new_customers), 0) AS blended_cac,
       coalesce(sum(new_customers) FILTER (ltv_to_cac > 3), 0)::BIGINT AS efficient_customers,
       100 * efficient_customers / nullif(sum(new_customers), 0) AS efficient_share_pct
FROM $monthly_cac_by_channel
GROUP BY month_key
