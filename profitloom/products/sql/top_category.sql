-- The category with the most revenue according to the catalog.
SELECT category, round_even(coalesce(sum(total_revenue), 0) * 100, 0) / 100 AS total_revenue
FROM $clean_skus
WHERE category IS NOT NULL
GROUP BY category
ORDER BY 2 DESC, category
LIMIT 1
