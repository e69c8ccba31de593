-- The uncleaned ledger with the region, channel, tier and return risk of any profile.
SELECT l.*, macro_region, utm_medium, tier, return_rate_pct
FROM order_ledger l LEFT JOIN $flat_profiles ON customer_id = exact_id
