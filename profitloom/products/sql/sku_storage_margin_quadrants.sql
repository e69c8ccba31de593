-- Products sorted into stars, costly, thin and dead weight by storage burden and margin.
WITH rated AS (
    SELECT product_id, category, inventory_cost_burden, gross_margin_pct,
           inventory_cost_burden > quantile_disc(inventory_cost_burden, 0.5) OVER () AS costly,
           gross_margin_pct < quantile_disc(gross_margin_pct, 0.5) OVER () AS thin
    FROM $clean_skus
    WHERE inventory_cost_burden IS NOT NULL AND gross_margin_pct IS NOT NULL)
SELECT * EXCLUDE (costly, thin),
       CASE WHEN costly AND thin THEN 'dead_weight' WHEN costly THEN 'costly'
            WHEN thin THEN 'thin' ELSE 'star' END AS quadrant
FROM rated
