-- The monthly EBITDA waterfall and cost rates, with all filings of a month summed.
WITH summed AS (
    SELECT pnl_month,
           coalesce(sum(gross_revenue) FILTER (isfinite(gross_revenue)), 0)
               AS gross_revenue,
           coalesce(sum(total_cogs) FILTER (isfinite(total_cogs)), 0)
               AS total_cogs,
           coalesce(sum(total_discounts) FILTER (isfinite(total_discounts)), 0)
               AS total_discounts,
           coalesce(sum(total_shipping) FILTER (isfinite(total_shipping)), 0)
               AS total_shipping,
           coalesce(sum(total_payment_fees) FILTER (isfinite(total_payment_fees)), 0)
               AS total_payment_fees,
           coalesce(sum(actual_net_revenue) FILTER (isfinite(actual_net_revenue)), 0)
               AS actual_net_revenue,
           coalesce(sum(monthly_labor_cost), 0)::BIGINT AS monthly_labor_cost,
           coalesce(sum(warehouse_rent), 0)::BIGINT AS warehouse_rent
    FROM monthly_pnl
    WHERE pnl_month IS NOT NULL
    GROUP BY pnl_month)
SELECT *,
       gross_revenue - total_cogs AS after_cogs,
       after_cogs - total_discounts AS after_discounts,
       after_discounts - total_shipping AS after_shipping,
       after_shipping - total_payment_fees AS after_payment_fees,
       after_payment_fees - monthly_labor_cost AS after_labor,
       after_labor - warehouse_rent AS ebitda,
       ebitda / nullif(gross_revenue, 0) AS ebitda_margin_pct,
       total_discounts / nullif(gross_revenue, 0) AS discount_rate_pct,
       total_cogs / nullif(gross_revenue, 0) AS cogs_rate_pct,
       monthly_labor_cost / nullif(gross_revenue, 0) AS labor_rate_pct
FROM summed
