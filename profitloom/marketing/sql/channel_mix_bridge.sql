-- Whether revenue moved with the number of customers, their channel mix or their spending.
WITH channels AS (
    SELECT order_month, (order_month || '-01')::DATE AS m, acq_channel, unique_customers AS n,
           total_revenue AS amount, amount / n AS rate
    FROM $customers_by_channel_month),
months AS (SELECT m, sum(n) AS n, sum(amount) AS amount FROM channels GROUP BY m)
SELECT c.order_month, sum(c.amount) AS revenue, p.amount AS prior_revenue,
       (sum(c.n) - p.n) * p.amount / p.n AS customer_effect,
       sum(c.n * (coalesce(b.rate, c.rate) - p.amount / p.n)) AS mix_effect,
       coalesce(sum(c.n * (c.rate - b.rate)), 0) AS spend_effect
FROM channels c
JOIN months p ON p.m = c.m - INTERVAL 1 MONTH
LEFT JOIN channels b ON b.m = p.m AND b.acq_channel = c.acq_channel
GROUP BY c.order_month, p.n, p.amount
