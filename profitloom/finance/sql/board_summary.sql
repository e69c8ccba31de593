-- The period's profit and the two savings levers.
SELECT count(*) AS pnl_months,
       coalesce(sum(actual_net_revenue), 0) AS total_net_revenue,
       coalesce(sum(ebitda_proxy), 0) AS total_ebitda_proxy,
       100 * total_ebitda_proxy / greatest(total_net_revenue, 1e-9) AS ebitda_margin_pct,
       (SELECT coalesce(sum(storage_burden), 0) FROM $sku_contribution) AS storage_cost_total,
       (SELECT total_savings FROM $sku_rationalization) AS sku_savings,
       (SELECT margin_uplift_pts FROM $sku_rationalization) AS sku_uplift_pts,
       (SELECT worst_channel FROM $budget_reallocation) AS worst_channel,
       (SELECT best_channel FROM $budget_reallocation) AS best_channel,
       (SELECT marketing_savings FROM $budget_reallocation) AS marketing_savings,
       (SELECT margin_uplift_pts FROM $budget_reallocation) AS marketing_uplift_pts
FROM $monthly_merged_table
