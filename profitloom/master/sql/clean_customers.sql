-- The flat customer table without locked profiles.
SELECT exact_id AS customer_id, utm_medium AS acq_channel, device, macro_region, micro_zone,
       primary_goal, tier AS loyalty_tier, reward_points, projected_ltv,
       return_rate_pct AS customer_return_rate_pct
FROM $flat_profiles
WHERE fraud_lock = 'false'
