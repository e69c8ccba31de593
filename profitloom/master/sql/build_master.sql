-- Every valid order line with its customer and product.
SELECT l.*, c.* EXCLUDE (customer_id), gross_margin_pct, storage_cost_per_unit,
       average_days_in_inventory, inventory_cost_burden, return_rate, eco_friendly, is_dead_stock
FROM $clean_transactions l
LEFT JOIN $clean_customers c ON l.customer_id = c.customer_id
LEFT JOIN $clean_skus s ON l.product_id = s.product_id
