-- Each channel's monthly spend against the buyers that it newly won.
WITH budgets AS (
    SELECT left(spend_month, 7) AS month_key, channel, sum(spend) AS amount
    FROM $clean_marketing
    GROUP BY ALL),
won AS (
    SELECT cohort_month AS month_key, trim(acquisition_channel, $WHITE_SPACE) AS channel,
           count(DISTINCT customer_id) AS buyers, avg(projected_ltv) AS avg_projected_ltv
    FROM $customer_behavior_enriched
    GROUP BY ALL)
SELECT month_key, channel, coalesce(amount, 0) AS spend, coalesce(buyers, 0) AS new_customers,
       avg_projected_ltv, spend / buyers AS cac,
       CASE WHEN cac > 1e-9 THEN avg_projected_ltv / cac END AS ltv_to_cac
FROM budgets FULL JOIN won USING (month_key, channel)
WHERE month_key <> '' AND channel <> ''
