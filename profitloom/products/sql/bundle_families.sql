-- Families of products that sell together, with the dead stock in each.
WITH RECURSIVE links AS (
    SELECT product_id, partner_id
    FROM $product_pairs
    WHERE shared_baskets >= 3 AND 10 * shared_baskets >= least(baskets, partner_baskets)),
reach(product_id, relative_id) AS (
    SELECT product_id, product_id FROM links
    UNION
    SELECT partner_id, relative_id FROM reach JOIN links USING (product_id)),
families AS (SELECT product_id, min(relative_id) AS family_id FROM reach GROUP BY product_id)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       count(*) FILTER (is_dead_stock) OVER (PARTITION BY family_id) AS dead_stock_members
FROM families LEFT JOIN $clean_skus USING (product_id)
