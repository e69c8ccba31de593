-- Each buyer's behavior with their channel, tier, projected value, risk and region.
SELECT b.*, utm_medium AS acquisition_channel, tier AS customer_tier, projected_ltv,
       return_rate_pct AS modeled_return_risk_pct, macro_region
FROM $customer_purchase_behavior b LEFT JOIN $flat_profiles ON customer_id = buyer_id
