-- The risk list: the ten products that contribute least, lowest first.
SELECT row_number() OVER (ORDER BY contribution_proxy, product_id, storage_burden)::INT
           AS risk_rank,
       product_id, category, contribution_proxy, return_rate, storage_burden
FROM $sku_contribution
QUALIFY risk_rank <= 10
