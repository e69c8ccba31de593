-- Monthly revenue and costs rebuilt from the ledger, against each month's first filing.
WITH rebuilt AS (
    SELECT order_month,
           [coalesce(sum(line_revenue), 0), coalesce(sum(line_cogs), 0),
            coalesce(sum(shipping_cost), 0), coalesce(sum(payment_processing_fee), 0)] AS amounts
    FROM $clean_transactions
    GROUP BY order_month),
compared AS (
    SELECT order_month, pnl_month,
           unnest(['gross_revenue', 'total_cogs', 'total_shipping', 'total_payment_fees'])
               AS measure_name,
           unnest(amounts) AS ledger_amount,
           unnest([gross_revenue, total_cogs, total_shipping, total_payment_fees]) AS pnl_amount
    FROM rebuilt FULL JOIN $first_filings ON order_month = pnl_month)
SELECT coalesce(order_month, pnl_month) AS month_key, measure_name, ledger_amount, pnl_amount,
       ledger_amount / nullif(pnl_amount, 0) AS ledger_to_pnl,
       CASE WHEN pnl_month IS NULL THEN 'ledger_only'
            WHEN order_month IS NULL THEN 'pnl_only'
            ELSE 'both' END AS found_in
FROM compared
