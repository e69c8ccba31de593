-- Each month's buyers as new, retained, reactivated or lapsed, to explain flat retention.
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM $buyer_lines),
steps AS (SELECT m, lag(m) OVER (PARTITION BY customer_id ORDER BY m) AS previous FROM active),
flows AS (
    SELECT m, count(*) AS active_customers, count(*) FILTER (previous IS NULL) AS new_customers,
           count(*) FILTER (previous = m - INTERVAL 1 MONTH) AS retained_customers,
           count(*) FILTER (previous < m - INTERVAL 1 MONTH) AS reactivated_customers
    FROM steps
    GROUP BY m)
SELECT strftime(f.m, '%Y-%m') AS order_month, f.* EXCLUDE (m),
       coalesce(p.active_customers, 0) - f.retained_customers AS lapsed_customers
FROM flows f LEFT JOIN flows p ON p.m = f.m - INTERVAL 1 MONTH
