-- Whether each month's whole mix improved enough in cost, value, volume and margin.
WITH months AS (
    SELECT *, CASE WHEN spend >= 0.005 THEN blended_cac END AS cost,
           (SELECT sum(avg_projected_ltv * new_customers) / sum(new_customers)
            FROM $monthly_cac_by_channel c
            WHERE c.month_key = b.month_key AND avg_projected_ltv IS NOT NULL) AS worth,
           (SELECT coalesce(sum(line_margin), 0) / nullif(count(DISTINCT customer_id), 0)
            FROM $buyer_lines WHERE order_month = month_key) AS per_buyer
    FROM $blended_cac_trend b
    WHERE regexp_full_match(month_key, '\d{4}-(0[1-9]|1[0-2])')),
figures AS (
    SELECT month_key, try_cast(month_key || '-01' AS DATE) AS first_day,
           unnest(['blended_cac', 'blended_ltv_to_cac', 'new_customers', 'profitable_share',
                   'margin_per_customer']) AS criterion,
           unnest([cost, worth / cost, new_customers, efficient_share_pct, per_buyer]) AS amount,
           unnest([-0.12, 0.20, -0.05, 0.15, 0.08]) AS target
    FROM months),
changes AS (
    SELECT this.*, previous.amount AS prior_value,
           round((this.amount - prior_value) / nullif(abs(prior_value), 0), 6) AS change,
           if(this.criterion = 'blended_cac', change <= this.target, change >= this.target) AS passed
    FROM figures this LEFT JOIN figures previous
    ON this.criterion = previous.criterion AND this.first_day = previous.first_day + INTERVAL 1 MONTH)
SELECT this.month_key, this.criterion, this.amount AS current_value, this.prior_value, this.passed,
       coalesce(NOT this.passed AND NOT previous.passed, false) AS missed_twice
FROM changes this LEFT JOIN changes previous
ON this.criterion = previous.criterion AND this.first_day = previous.first_day + INTERVAL 1 MONTH
