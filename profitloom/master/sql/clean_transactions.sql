-- The valid order lines with their month and financials.
WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(order_date, $WHITE_SPACE), $ISO_DATE)
             THEN try_cast(trim(order_date, $WHITE_SPACE) AS TIMESTAMP) END AS order_date,
        if(isfinite(selling_price), selling_price, NULL) AS selling_price,
        if(isfinite(cost_price), cost_price, NULL) AS cost_price,
        if(isfinite(shipping_cost), shipping_cost, NULL) AS shipping_cost,
        if(isfinite(payment_processing_fee), payment_processing_fee, NULL)
            AS payment_processing_fee)
    FROM order_ledger)
SELECT *,
       strftime(order_date, '%Y-%m') AS order_month,
       quantity * selling_price AS line_revenue,
       quantity * cost_price AS line_cogs,
       line_revenue - line_cogs - shipping_cost - payment_processing_fee AS line_margin
FROM parsed
WHERE customer_id IS NOT NULL AND year(order_date) >= 1
