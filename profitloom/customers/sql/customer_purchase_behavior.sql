-- Each buyer's orders, revenue, frequency and cohort, from a ledger of any layout.
SELECT customer_id, count(DISTINCT order_id) + max((order_id IS NULL)::INT) AS order_count,
       coalesce(sum(line_revenue), 0) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       revenue / order_count AS aov,
       order_count
           / greatest(1, (date_sub('day', first_order_date, last_order_date) + 1) / 30.4)
           AS purchase_frequency_per_month,
       order_count > 1 AS repeat_customer, strftime(first_order_date, '%Y-%m') AS cohort_month
FROM $buyer_lines
GROUP BY customer_id
