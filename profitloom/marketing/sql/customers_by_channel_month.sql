-- Which channels bring active customers each month, and what those customers spend.
SELECT * REPLACE (round_even(total_revenue * 100, 0) / 100 AS total_revenue,
                  round_even(avg_projected_ltv * 100, 0) / 100 AS avg_projected_ltv,
                  round_even(avg_order_value * 100, 0) / 100 AS avg_order_value)
FROM $unrounded_channel_months
