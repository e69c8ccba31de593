-- The monthly profit after marketing spend and allocated storage cost.
WITH joined AS (
    SELECT f.* EXCLUDE (line_no, filings),
           (SELECT sum(storage_burden) FROM $sku_contribution) * gross_revenue
               / greatest(sum(gross_revenue) OVER (), 1e-9) AS estimated_warehouse_storage_cost,
           m.* EXCLUDE (spend_month)
    FROM $first_filings f LEFT JOIN $marketing_pivot m ON pnl_month = spend_month),
filled AS (SELECT pnl_month, coalesce(COLUMNS(* EXCLUDE (pnl_month)), 0) FROM joined)
SELECT *,
       actual_net_revenue - total_cogs - monthly_labor_cost - warehouse_rent - marketing_spend
           - estimated_warehouse_storage_cost AS ebitda_proxy,
       coalesce(100 * ebitda_proxy / nullif(actual_net_revenue, 0), 0) AS ebitda_proxy_margin_pct
FROM filled
