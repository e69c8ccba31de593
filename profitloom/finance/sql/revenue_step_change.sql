-- Tries every split, and measures its squared error directly.
WITH sales AS (
    SELECT lower(trim(category, $WHITE_SPACE)) AS label, order_date::DATE AS d,
           sum(line_revenue) AS amount
    FROM $clean_transactions
    GROUP BY ALL),
grid AS (
    SELECT label, unnest((SELECT list(DISTINCT d) FROM sales)) AS d
    FROM (SELECT DISTINCT label FROM sales WHERE label <> '')),
series AS (
    SELECT label, list(d ORDER BY d) AS dates, list(coalesce(amount, 0) ORDER BY d) AS amounts
    FROM grid LEFT JOIN sales USING (label, d)
    GROUP BY label),
splits AS (
    SELECT label, dates[k + 1] AS change_day, amounts[:k] AS earlier, amounts[k + 1:] AS later
    FROM (SELECT *, unnest(range(28, len(amounts) - 27)) AS k FROM series))
SELECT label AS category, change_day,
       list_avg(earlier) AS mean_before, list_avg(later) AS mean_after
FROM splits
QUALIFY row_number() OVER (
    PARTITION BY label
    ORDER BY list_var_pop(earlier) * len(earlier) + list_var_pop(later) * len(later),
             change_day) = 1
