-- Rows, revenue and LTV per month and channel, under the original and the newest profiles.
WITH newest AS (
    SELECT * FROM $profile_versions
    QUALIFY row_number() OVER (
        PARTITION BY profile_key ORDER BY exported_at DESC NULLS LAST, file_name DESC) = 1),
masters AS (
    SELECT true AS earlier, order_month, acq_channel AS channel, line_revenue, projected_ltv
    FROM $build_master
    UNION ALL
    SELECT false, order_month, utm_medium, line_revenue, projected_ltv
    FROM $clean_transactions LEFT JOIN newest ON customer_id = exact_id AND fraud_lock = 'false')
SELECT order_month, coalesce(channel, '(none)') AS acq_channel,
       count(*) FILTER (earlier) AS rows_before, count(*) FILTER (NOT earlier) AS rows_after,
       coalesce(sum(line_revenue) FILTER (earlier), 0) AS revenue_before,
       coalesce(sum(line_revenue) FILTER (NOT earlier), 0) AS revenue_after,
       avg(projected_ltv) FILTER (earlier) AS avg_ltv_before,
       avg(projected_ltv) FILTER (NOT earlier) AS avg_ltv_after
FROM masters
GROUP BY ALL
