-- One row of headline figures on profit, the catalog and the customer base.
WITH filed AS (
    SELECT (SELECT count(*) FROM monthly_pnl) AS pnl_rows_raw,
           count(*) AS pnl_months_clean,
           count(*) FILTER (source_rows_for_month > 1) AS duplicate_months,
           coalesce(sum(gross_revenue), 0) AS total_gross_revenue,
           coalesce(sum(actual_net_revenue), 0) AS total_net_revenue,
           coalesce(sum(estimated_operating_profit), 0) AS estimated_operating_profit,
           100 * coalesce(sum(estimated_operating_profit), 0) / nullif(total_net_revenue, 0)
               AS estimated_operating_margin_pct
    FROM $monthly_operating_profit),
products AS (
    SELECT count(*) AS sku_rows,
           coalesce(sum(if(isfinite(total_revenue), total_revenue, NULL)), 0) AS sku_total_revenue,
           coalesce(sum(total_units_sold), 0)::BIGINT AS sku_total_units,
           100 * coalesce(sum(if(isfinite(total_revenue), total_revenue, NULL))
                              FILTER (lower(eco_friendly) IN ('true', '1', 'yes')), 0)
               / nullif(sku_total_revenue, 0) AS eco_revenue_share_pct
    FROM sku_catalog),
people AS (
    SELECT count(*) AS profile_count, avg(projected_ltv) AS avg_projected_ltv,
           avg(return_rate_pct) AS avg_modeled_return_risk_pct,
           count(*) FILTER (fraud_lock = 'true') AS fraud_locked_profiles
    FROM $flat_profiles)
SELECT * FROM filed POSITIONAL JOIN products POSITIONAL JOIN people
