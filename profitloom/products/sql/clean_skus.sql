-- The clean product catalog with storage burden per unit and a dead stock flag.
WITH typed AS (
    SELECT product_id, category,
           CASE WHEN color NOT IN $MISSING_MARKERS THEN color END AS color,
           CASE eco_friendly WHEN 'True' THEN true WHEN 'False' THEN false END AS eco_friendly,
           if(isfinite(total_revenue), total_revenue, NULL) AS total_revenue, total_units_sold,
           if(isfinite(gross_margin), gross_margin, NULL) AS gross_margin_pct,
           average_days_in_inventory,
           if(isfinite(return_rate), return_rate, NULL) AS return_rate,
           if(isfinite(storage_cost_per_unit), storage_cost_per_unit, NULL) AS storage_cost_per_unit
    FROM sku_catalog)
SELECT *, storage_cost_per_unit * average_days_in_inventory AS inventory_cost_burden,
       coalesce(average_days_in_inventory > 60 AND gross_margin_pct < 0.5, false) AS is_dead_stock
FROM typed
