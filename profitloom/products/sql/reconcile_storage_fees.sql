-- Each product's own storage cost against the vendor's rate card.
WITH products AS (
    SELECT product_id, category,
           if(isfinite(storage_cost_per_unit), storage_cost_per_unit, NULL) AS own_fee,
           CASE WHEN lower(eco_friendly) IN ('true', '1', 'yes') THEN 'Eco-Friendly'
                ELSE 'Standard' END AS handling_type
    FROM sku_catalog),
matched AS (
    SELECT product_id, p.handling_type, own_fee,
           min(monthly_storage_fee_per_unit) AS card_fee,
           count(DISTINCT monthly_storage_fee_per_unit) AS card_fee_count
    FROM products p
    LEFT JOIN rate_card c
      ON lower(trim(p.category, $WHITE_SPACE)) = lower(trim(c.category, $WHITE_SPACE))
     AND lower(p.handling_type) = lower(trim(c.handling_type, $WHITE_SPACE))
     AND isfinite(monthly_storage_fee_per_unit)
    GROUP BY ALL)
SELECT *,
       CASE WHEN card_fee_count = 0 THEN 'no_card_fee'
            WHEN card_fee_count > 1 THEN 'card_conflict'
            WHEN own_fee IS NULL THEN 'no_own_fee'
            WHEN abs(own_fee - card_fee) < 0.005 THEN 'match'
            ELSE 'mismatch' END AS check_status
FROM matched
