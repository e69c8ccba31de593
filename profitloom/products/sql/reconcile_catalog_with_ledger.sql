-- The catalog's stated totals against the ledger, with unknown and unsold products.
WITH sold AS (
    SELECT product_id, coalesce(sum(line_revenue), 0) AS ledger_revenue,
           coalesce(sum(quantity), 0)::BIGINT AS ledger_units,
           avg(return_flag) FILTER (return_flag IN (0, 1)) AS ledger_return_rate
    FROM $clean_transactions
    WHERE product_id IS NOT NULL
    GROUP BY product_id)
SELECT coalesce(c.product_id, l.product_id) AS product_id,
       CASE WHEN l.product_id IS NULL THEN 'catalog_only'
            WHEN c.product_id IS NULL THEN 'ledger_only'
            ELSE 'both' END AS found_in,
       total_revenue AS catalog_revenue, ledger_revenue, total_units_sold AS catalog_units,
       ledger_units, ledger_units - total_units_sold AS units_difference,
       return_rate AS catalog_return_rate, ledger_return_rate
FROM $clean_skus c FULL JOIN sold l ON c.product_id = l.product_id
