-- How long the buyers won by each month's spend in a channel took to earn it back.
WITH members AS (
    SELECT DISTINCT customer_id, cohort_month AS month_key, first_order_date,
                    lower(trim(acquisition_channel, $WHITE_SPACE)) AS label
    FROM $customer_behavior_enriched),
budgets AS (
    SELECT month_key, lower(channel) AS label, sum(spend) AS spend
    FROM $monthly_cac_by_channel
    GROUP BY ALL),
earnings AS (
    SELECT month_key, label, customer_id,
           date_diff('month', first_order_date, order_date)::INT AS months,
           coalesce(sum(line_margin) OVER (PARTITION BY month_key, label ORDER BY order_month), 0)
               AS earned
    FROM $buyer_lines JOIN members USING (customer_id))
SELECT month_key,
       array_to_string([upper(word[1]) || word[2:] FOR word IN split(label, ' ')], ' ') AS channel,
       spend, count(DISTINCT customer_id) AS new_customers,
       coalesce(max_by(earned, months), 0) AS margin_to_date,
       margin_to_date / spend AS margin_to_spend,
       min(months) FILTER (earned >= spend) AS payback_months
FROM budgets LEFT JOIN earnings USING (month_key, label)
WHERE spend >= 0.005
GROUP BY month_key, label, spend
