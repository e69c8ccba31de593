-- Each order's size, revenue and margin, and whether it needs eco packing or a sign-off.
SELECT customer_id, order_id, min(order_date) AS order_date, count(*) AS line_count,
       count(DISTINCT product_id) AS product_count,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units,
       coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(shipping_cost), 0) AS shipping_cost,
       coalesce(sum(line_margin), 0) AS margin,
       coalesce(bool_or(product_id IN (
           SELECT product_id FROM sku_catalog WHERE lower(eco_friendly) IN ('true', '1', 'yes'))),
           false) AS needs_eco_packing,
       units > 3 AS needs_signoff
FROM $clean_transactions
WHERE order_id IS NOT NULL
GROUP BY customer_id, order_id
