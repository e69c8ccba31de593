-- The monthly channel figures rolled up to one line per channel.
SELECT acq_channel, sum(unique_customers)::BIGINT AS customer_months,
       sum(total_revenue) AS total_revenue, avg(avg_projected_ltv) AS avg_projected_ltv
FROM $customers_by_channel_month
GROUP BY acq_channel
