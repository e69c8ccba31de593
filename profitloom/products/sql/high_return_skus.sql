-- The five products with the highest return rate according to the catalog.
SELECT row_number() OVER (ORDER BY return_rate DESC, product_id)::INT AS return_rank,
       product_id, category, return_rate
FROM $clean_skus
WHERE return_rate IS NOT NULL
QUALIFY return_rank <= 5
