-- How far lines that were sent twice overstate each month's revenue and margin.
WITH marked AS (
    SELECT *, row_id NOT IN (SELECT row_id FROM $original_lines) AS resent FROM $clean_transactions)
SELECT order_month, count(*) AS line_count, count(*) FILTER (resent) AS resent_lines,
       coalesce(sum(line_revenue) FILTER (resent), 0) AS overstated_revenue,
       coalesce(sum(line_margin) FILTER (resent), 0) AS overstated_margin
FROM marked
GROUP BY order_month
