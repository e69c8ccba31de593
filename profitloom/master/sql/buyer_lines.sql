-- The valid order lines under their normalized customer id.
SELECT * REPLACE (
    coalesce(nullif(regexp_extract(customer_id, 'CUST-[0-9]+'), ''),
             trim(customer_id, $WHITE_SPACE)) AS customer_id)
FROM $clean_transactions
WHERE trim(customer_id, $WHITE_SPACE) <> ''
