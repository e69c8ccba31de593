-- Every two products that share a basket, in both directions, with all the counts involved.
WITH items AS (
    SELECT DISTINCT customer_id, order_id, product_id
    FROM $clean_transactions
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT a.product_id, b.product_id AS partner_id, a.baskets, b.baskets AS partner_baskets,
       count(*) AS shared_baskets,
       (SELECT count(DISTINCT (customer_id, order_id)) FROM items) AS all_baskets
FROM counted a JOIN counted b USING (customer_id, order_id)
WHERE a.product_id <> b.product_id
GROUP BY 1, 2, 3, 4
