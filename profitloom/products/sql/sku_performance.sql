-- Ledger totals per product beside its catalog attributes, highest revenue first.
SELECT product_id, category,
       round_even(coalesce(sum(line_revenue), 0) * 100, 0) / 100 AS total_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS total_units_sold,
       round_even(coalesce(sum(line_margin), 0) * 100, 0) / 100 AS total_line_margin,
       round_even(avg(selling_price) * 100, 0) / 100 AS avg_selling_price,
       coalesce(sum(return_flag), 0)::BIGINT AS returned_orders,
       count(DISTINCT order_id) AS total_orders,
       gross_margin_pct, return_rate, storage_cost_per_unit, inventory_cost_burden, is_dead_stock
FROM $build_master
WHERE product_id IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
