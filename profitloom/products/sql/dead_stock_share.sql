-- How much of the catalog is both slow-moving and low in margin.
SELECT count(*) AS sku_count, count(*) FILTER (is_dead_stock) AS dead_stock_count,
       100 * dead_stock_count / nullif(sku_count, 0) AS dead_stock_pct
FROM $clean_skus
