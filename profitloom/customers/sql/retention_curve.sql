-- All cohorts averaged into one retention curve by months since the first order.
SELECT months_later, count(*) AS cohort_count, avg(retention_rate) AS avg_retention_rate,
       sum(customers_active) / sum(cohort_size) AS weighted_retention_rate
FROM $cohort_retention
GROUP BY months_later
