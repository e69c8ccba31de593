-- The ledger rows that are no valid lines, each with its reason.
SELECT row_id, order_id, order_date, customer_id,
       CASE WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN coalesce(trim(order_date, $WHITE_SPACE), '') = '' THEN 'missing_date'
            ELSE 'unreadable_date' END AS reason
FROM order_ledger ANTI JOIN $clean_transactions USING (row_id)
