-- The true distinct counts, which the estimates from sketches are checked against.
WITH periods AS (
    SELECT acq_channel, customer_id, order_id,
           unnest(['month', 'quarter', 'year', 'all']) AS period_kind,
           unnest([order_month, left(order_month, 4) || '-Q' || quarter(order_date),
                   left(order_month, 4), 'all']) AS period_label
    FROM $build_master
    WHERE acq_channel IS NOT NULL)
SELECT acq_channel, period_kind, period_label, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS order_count
FROM periods
GROUP BY ALL
