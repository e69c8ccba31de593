-- The row count and control total of every output of the reporting run.
WITH written(output_name, row_count, control) AS (
    SELECT 'monthly_merged_table', count(*), sum(ebitda_proxy) FROM $monthly_merged_table
    UNION ALL SELECT 'customer_purchase_behavior', count(*), sum(revenue)
              FROM $customer_purchase_behavior
    UNION ALL SELECT 'customer_behavior_enriched', count(*), sum(projected_ltv)
              FROM $customer_behavior_enriched
    UNION ALL SELECT 'customer_cohorts', count(*), sum(customers) FROM $customer_cohorts
    UNION ALL SELECT 'cohort_by_channel', count(*), sum(customers) FROM $cohort_by_channel
    UNION ALL SELECT 'channel_cac_ltv', count(*), sum(total_ad_spend) FROM $channel_cac_ltv
    UNION ALL SELECT 'bottom10_skus', count(*), sum(contribution_proxy) FROM $bottom10_skus
    UNION ALL SELECT 'board_summary', count(*), sum(sku_savings) FROM $board_summary)
SELECT output_name, row_count, coalesce(control, 0) AS control_total FROM written
