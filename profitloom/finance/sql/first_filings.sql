-- The first filing of each month, with NaN as null, and how often the month was filed.
SELECT * REPLACE (
           if(isfinite(gross_revenue), gross_revenue, NULL) AS gross_revenue,
           if(isfinite(total_cogs), total_cogs, NULL) AS total_cogs,
           if(isfinite(total_discounts), total_discounts, NULL) AS total_discounts,
           if(isfinite(total_shipping), total_shipping, NULL) AS total_shipping,
           if(isfinite(total_payment_fees), total_payment_fees, NULL) AS total_payment_fees,
           if(isfinite(actual_net_revenue), actual_net_revenue, NULL) AS actual_net_revenue),
       count(*) OVER (PARTITION BY pnl_month) AS filings
FROM monthly_pnl
WHERE pnl_month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pnl_month ORDER BY line_no) = 1
