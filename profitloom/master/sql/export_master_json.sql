-- Key columns of the master table as they read back from JSON Lines.
SELECT row_id, order_date, customer_id, shipping_provider, transaction_log, acq_channel,
       loyalty_tier, quantity, line_margin, is_dead_stock
FROM $build_master
