-- Whether orders with a promotion code are larger, thinner in margin or returned more often.
SELECT promo_code, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(line_revenue), 0) AS revenue, revenue / nullif(order_count, 0) AS aov,
       sum(line_margin) / nullif(sum(line_revenue) FILTER (line_margin IS NOT NULL), 0)
           AS margin_rate,
       avg(return_flag) FILTER (return_flag IN (0, 1)) AS return_share
FROM $clean_transactions JOIN $parse_transaction_log USING (row_id)
GROUP BY promo_code
