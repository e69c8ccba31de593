-- Retention laid out with one row per cohort and a column for each of its first 24 months.
WITH cohorts AS (
    SELECT cohort_month, cohort_size, map(list(months_later), list(customers_active)) AS active,
           date_diff('month', (cohort_month || '-01')::DATE,
                     (SELECT max(order_date) FROM $clean_transactions)) AS months_seen
    FROM $cohort_retention
    GROUP BY cohort_month, cohort_size),
rates AS (
    SELECT *, [coalesce(active[k::INT], 0) / cohort_size FOR k IN range(months_seen + 1)] AS r
    FROM cohorts)
SELECT cohort_month, cohort_size,
       r[1] AS month_0, r[2] AS month_1, r[3] AS month_2, r[4] AS month_3,
       r[5] AS month_4, r[6] AS month_5, r[7] AS month_6, r[8] AS month_7,
       r[9] AS month_8, r[10] AS month_9, r[11] AS month_10, r[12] AS month_11,
       r[13] AS month_12, r[14] AS month_13, r[15] AS month_14, r[16] AS month_15,
       r[17] AS month_16, r[18] AS month_17, r[19] AS month_18, r[20] AS month_19,
       r[21] AS month_20, r[22] AS month_21, r[23] AS month_22, r[24] AS month_23
FROM rates
