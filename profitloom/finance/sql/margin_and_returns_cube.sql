-- Revenue, margin, shipping and returns by category, region and carrier, with subtotals.
WITH labelled AS (
    SELECT coalesce(category, '(none)') AS c, coalesce(ship_region, '(none)') AS r,
           coalesce(shipping_provider, '(none)') AS p, *
    FROM $clean_transactions)
SELECT grouping(c, r, p)::INT AS rolled_up, coalesce(c, '(all)') AS category,
       coalesce(r, '(all)') AS ship_region, coalesce(p, '(all)') AS shipping_provider,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(line_margin), 0) AS margin,
       coalesce(sum(shipping_cost), 0) AS shipping_cost,
       coalesce(sum(line_revenue) FILTER (return_flag = 1), 0) AS returned_revenue
FROM labelled
GROUP BY CUBE (c, r, p)
HAVING count(*) > 0
