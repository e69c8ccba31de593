-- The exact value of every order, which the estimated quantiles are checked against.
SELECT order_month, coalesce(sum(line_revenue), 0) AS order_value
FROM $clean_transactions
WHERE order_id IS NOT NULL
GROUP BY order_month, customer_id, order_id
