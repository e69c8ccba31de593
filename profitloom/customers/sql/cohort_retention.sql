-- How many customers of each first-order month come back in each later month.
WITH dated AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS started
    FROM $clean_transactions),
active AS (
    SELECT strftime(started, '%Y-%m') AS cohort_month,
           date_diff('month', started, order_date)::INT AS months_later,
           count(DISTINCT customer_id) AS customers_active
    FROM dated
    GROUP BY ALL)
SELECT a.*, s.customers_active AS cohort_size,
       round_even(a.customers_active / s.customers_active * 10000, 0) / 10000 AS retention_rate
FROM active a JOIN active s ON a.cohort_month = s.cohort_month AND s.months_later = 0
