-- The valid lines that are the first of their kind: no earlier row has the same raw content.
WITH firsts AS (
    SELECT min(row_id) AS row_id
    FROM order_ledger
    GROUP BY order_id, order_date, customer_id, product_id, category, ship_region, quantity,
             if(isfinite(selling_price), selling_price, NULL),
             if(isfinite(cost_price), cost_price, NULL),
             if(isfinite(shipping_cost), shipping_cost, NULL),
             if(isfinite(payment_processing_fee), payment_processing_fee, NULL),
             shipping_provider, return_flag, transaction_log)
SELECT * FROM $clean_transactions SEMI JOIN firsts USING (row_id)
