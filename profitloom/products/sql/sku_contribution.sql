-- Each product's contribution after storage fees and unrecovered returns.
WITH products AS (
    SELECT s.*,
           CASE WHEN lower(raw.eco_friendly) IN ('true', '1', 'yes') THEN 'Eco-Friendly'
                ELSE 'Standard' END AS handling_type
    FROM $clean_skus s JOIN sku_catalog raw USING (product_id))
SELECT product_id, category, handling_type,
       coalesce(if(isfinite(monthly_storage_fee_per_unit), monthly_storage_fee_per_unit, NULL),
                storage_cost_per_unit, 0) AS applied_storage_fee_per_unit,
       coalesce(return_rate, 0) AS return_rate,
       coalesce(total_revenue * gross_margin_pct, 0) AS gross_margin_value,
       coalesce(total_units_sold, 0) * applied_storage_fee_per_unit AS storage_burden,
       coalesce(total_revenue * return_rate * 0.30, 0) AS return_loss_proxy,
       gross_margin_value - storage_burden - return_loss_proxy AS contribution_proxy
FROM products LEFT JOIN rate_card USING (category, handling_type)
