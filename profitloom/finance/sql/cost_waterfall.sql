-- Where each year's gross revenue goes on the way to EBITDA, without counting it twice.
WITH years AS (
    SELECT left(pnl_month, 4) AS pnl_year, coalesce(sum(f.gross_revenue), 0) AS gross,
           [sum(f.total_cogs), sum(f.total_discounts), sum(f.total_shipping),
            sum(f.total_payment_fees), sum(c.monthly_labor_cost), sum(f.warehouse_rent)] AS costs
    FROM $first_filings f JOIN $clean_pnl c USING (pnl_month)
    GROUP BY 1),
steps AS (
    SELECT pnl_year, gross, unnest([1, 2, 3, 4, 5, 6]) AS step_no,
           unnest(['total_cogs', 'total_discounts', 'total_shipping', 'total_payment_fees',
                   'monthly_labor_cost', 'warehouse_rent']) AS cost_name,
           coalesce(unnest(costs), 0) AS amount
    FROM years)
SELECT pnl_year, step_no, cost_name, amount,
       gross - sum(amount) OVER (PARTITION BY pnl_year ORDER BY step_no) AS remaining,
       amount / nullif(gross, 0) AS share_of_gross,
       row_number() OVER (PARTITION BY pnl_year ORDER BY amount DESC, step_no)::INT AS cost_rank
FROM steps
