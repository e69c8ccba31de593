-- The four sold products with the lowest gross margin, and what they made or lost.
SELECT row_number() OVER (ORDER BY gross_margin_pct, product_id, category)::INT AS margin_rank,
       product_id, category, gross_margin_pct, total_line_margin
FROM $sku_performance
WHERE gross_margin_pct IS NOT NULL
QUALIFY margin_rank <= 4
