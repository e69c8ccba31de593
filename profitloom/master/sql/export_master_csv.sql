-- Key columns of the master table as they read back from CSV, where empty text is null.
SELECT row_id, order_date, nullif(customer_id, '') AS customer_id,
       nullif(shipping_provider, '') AS shipping_provider,
       nullif(transaction_log, '') AS transaction_log, nullif(acq_channel, '') AS acq_channel,
       nullif(loyalty_tier, '') AS loyalty_tier, quantity, line_margin, is_dead_stock
FROM $build_master
