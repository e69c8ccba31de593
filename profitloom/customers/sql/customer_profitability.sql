-- Which buyers are profitable, and how concentrated the profit is.
WITH buyers AS (
    SELECT customer_id, count(*) AS line_count,
           coalesce(sum(round_even(line_margin * 100, 0)), 0)::BIGINT AS margin_cents
    FROM $buyer_lines
    GROUP BY customer_id)
SELECT *, margin_cents > 0 AS is_profitable, row_number() OVER best_first AS profit_rank,
       (sum(margin_cents) OVER best_first)::BIGINT AS cumulative_margin_cents
FROM buyers
WINDOW best_first AS (ORDER BY margin_cents DESC, customer_id)
