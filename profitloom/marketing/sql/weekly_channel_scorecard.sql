-- Each channel's weekly order value, repeat buying, returns and margin per customer.
WITH dated AS (
    SELECT *, date_trunc('week', order_date)::DATE AS week_start,
           min(order_date) OVER (PARTITION BY customer_id) AS first_seen
    FROM $build_master),
scored AS (
    SELECT *, sum(line_margin) OVER (PARTITION BY week_start, acq_channel, customer_id) AS earned
    FROM dated
    WHERE acq_channel IS NOT NULL)
SELECT week_start, acq_channel, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (first_seen < week_start) AS repeat_customers,
       count(DISTINCT customer_id) FILTER (earned >= 0.005) AS profitable_customers,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(line_margin), 0) AS margin,
       revenue / nullif(order_count, 0) AS aov, margin / customers AS margin_per_customer,
       avg(return_flag) FILTER (return_flag IN (0, 1)) AS return_share
FROM scored
GROUP BY week_start, acq_channel
