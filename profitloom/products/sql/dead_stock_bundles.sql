-- Up to three healthy products to bundle with each dead one.
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY shared_baskets DESC, partner_id)::INT
           AS partner_rank,
       partner_id, shared_baskets, shared_baskets / baskets AS confidence,
       confidence / (partner_baskets / all_baskets) AS lift
FROM $product_pairs
WHERE shared_baskets >= 2
  AND product_id IN (SELECT product_id FROM $clean_skus WHERE is_dead_stock)
  AND partner_id IN (SELECT product_id FROM $clean_skus WHERE NOT is_dead_stock)
QUALIFY partner_rank <= 3
