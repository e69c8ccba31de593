-- The products behind sku_rationalization: the list that the buying team would delist.
SELECT *,
       row_number() OVER (
           ORDER BY contribution_proxy, product_id, storage_burden, applied_storage_fee_per_unit)
           AS delist_rank
FROM $sku_contribution
QUALIFY delist_rank <= (count(*) OVER () + 4) // 5
