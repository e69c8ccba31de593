-- The row count and control total of every output of the extract run.
WITH written(output_name, file_format, row_count, control) AS (
    SELECT 'transactions_clean', 'csv', count(*), sum(line_revenue) FROM $clean_transactions
    UNION ALL SELECT 'customers_clean', 'csv', count(*), sum(projected_ltv) FROM $clean_customers
    UNION ALL SELECT 'sku_clean', 'csv', count(*), sum(inventory_cost_burden) FROM $clean_skus
    UNION ALL SELECT 'pnl_clean', 'csv', count(*), sum(ebitda) FROM $clean_pnl
    UNION ALL SELECT 'ops_clean', 'csv', count(*), sum(total_labor_cost) FROM $clean_ops_log
    UNION ALL SELECT 'marketing_clean', 'csv', count(*), sum(spend) FROM $clean_marketing
    UNION ALL SELECT 'warehouse_clean', 'csv', count(*), sum(monthly_storage_fee_per_unit)
              FROM $clean_rate_card
    UNION ALL SELECT 'master_transactions', 'csv', count(*), sum(line_margin) FROM $build_master
    UNION ALL SELECT 'master_transactions', 'json', count(*), sum(line_margin) FROM $build_master
    UNION ALL SELECT 'analytics_customers_by_channel_month', 'csv', count(*), sum(total_orders)
              FROM $customers_by_channel_month
    UNION ALL SELECT 'analytics_sku_performance', 'csv', count(*), sum(total_units_sold)
              FROM $sku_performance
    UNION ALL SELECT 'analytics_cohort_retention', 'csv', count(*), sum(customers_active)
              FROM $cohort_retention)
SELECT output_name, file_format, row_count, coalesce(control, 0) AS control_total FROM written
