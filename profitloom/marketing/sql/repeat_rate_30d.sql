-- The share of new customers who order again within 30 days, by cohort and channel.
WITH dated AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS started,
           max(order_date) OVER () AS latest
    FROM $build_master)
SELECT strftime(started, '%Y-%m') AS cohort_month, acq_channel,
       count(DISTINCT customer_id) AS eligible_customers,
       count(DISTINCT customer_id)
           FILTER (order_date > started AND order_date <= started + INTERVAL 720 HOUR)
           AS repeat_customers,
       repeat_customers / eligible_customers AS repeat_rate
FROM dated
WHERE acq_channel IS NOT NULL AND started + INTERVAL 720 HOUR <= latest
GROUP BY 1, 2
