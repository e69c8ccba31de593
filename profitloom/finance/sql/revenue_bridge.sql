-- Each month's change in revenue, explained by range, volume and price.
WITH sales AS (
    SELECT product_id, date_trunc('month', order_date) AS m, sum(quantity) AS units,
           sum(line_revenue) AS amount, amount / units AS price
    FROM $clean_transactions
    WHERE product_id IS NOT NULL AND selling_price IS NOT NULL AND quantity > 0
    GROUP BY 1, 2)
SELECT strftime(coalesce(n.m, p.m + INTERVAL 1 MONTH), '%Y-%m') AS order_month,
       sum(n.amount) AS revenue,
       coalesce(sum(p.amount), 0) AS prior_revenue,
       coalesce(sum(n.amount) FILTER (p.m IS NULL), 0) AS gained_revenue,
       coalesce(sum(p.amount) FILTER (n.m IS NULL), 0) AS lost_revenue,
       coalesce(sum((n.units - p.units) * p.price), 0) AS volume_effect,
       coalesce(sum((n.price - p.price) * n.units), 0) AS price_effect
FROM sales n FULL JOIN sales p ON n.product_id = p.product_id AND n.m = p.m + INTERVAL 1 MONTH
GROUP BY 1
HAVING count(n.m) > 0
