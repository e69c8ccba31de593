-- The margin on other products that rides on each product proposed for delisting.
WITH delisted AS (SELECT DISTINCT product_id FROM $bottom_fraction_skus),
contents AS (
    SELECT customer_id, order_id, product_id, sum(line_margin) AS margin,
           product_id NOT IN (FROM delisted) AS kept
    FROM $clean_transactions
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY customer_id, order_id, product_id),
exposed AS (
    SELECT *, sum(margin) FILTER (kept) OVER (PARTITION BY customer_id, order_id) AS attached
    FROM contents)
SELECT product_id, count(order_id) AS order_count,
       (SELECT coalesce(sum(line_margin), 0) FROM $clean_transactions sold
        WHERE sold.product_id = delisted.product_id) AS own_margin,
       coalesce(sum(attached), 0) AS attached_margin
FROM delisted LEFT JOIN exposed USING (product_id)
GROUP BY product_id
