-- What each product earns after its share of labor, rent, marketing and storage.
WITH sales AS (
    SELECT coalesce(product_id, '(none)') AS product, order_month, line_revenue, line_margin,
           sum(line_revenue) OVER (PARTITION BY order_month) AS earned
    FROM $clean_transactions)
SELECT product AS product_id, coalesce(sum(line_revenue), 0) AS revenue,
       coalesce(sum(line_margin), 0) AS margin,
       coalesce(sum(line_revenue / earned * monthly_labor_cost), 0) AS labor_cost,
       coalesce(sum(line_revenue / earned * warehouse_rent), 0) AS rent_cost,
       coalesce(sum(line_revenue / earned * marketing_spend), 0) AS marketing_cost,
       coalesce(sum(line_revenue / earned * estimated_warehouse_storage_cost), 0) AS storage_cost,
       margin - labor_cost - rent_cost - marketing_cost - storage_cost AS net_profit,
       coalesce(sum(line_revenue) FILTER (pnl_month IS NULL), 0) AS uncosted_revenue
FROM sales LEFT JOIN $monthly_merged_table ON order_month = pnl_month AND earned >= 0.005
GROUP BY product
