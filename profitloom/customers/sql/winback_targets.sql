-- High-value buyers who have gone quiet, with their favorite category.
WITH lines AS (
    SELECT *, coalesce(round_even(line_revenue * 100, 0), 0)::BIGINT AS cents FROM $buyer_lines),
buyers AS (
    SELECT customer_id, sum(cents)::BIGINT AS revenue_cents, max(order_date) AS last_order_date,
           date_sub('day', last_order_date, (SELECT max(order_date) FROM $clean_transactions))
               AS days_idle
    FROM lines
    GROUP BY customer_id),
best AS (
    SELECT * FROM buyers
    QUALIFY rank() OVER (ORDER BY revenue_cents DESC) <= (count(*) OVER () + 4) // 5),
favorites AS (
    SELECT customer_id, category AS favorite_category
    FROM lines
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(cents) DESC, category) = 1)
SELECT * FROM best LEFT JOIN favorites USING (customer_id)
WHERE days_idle >= 90
  AND NOT EXISTS (FROM $flat_profiles WHERE buyer_id = customer_id AND fraud_lock <> 'false')
