-- How much revenue the channel reports miss, by the reason that its lines have no channel.
WITH ids AS (
    SELECT customer_id, count(*) AS lines, sum(line_revenue) AS amount,
           coalesce(nullif(regexp_extract(customer_id, 'CUST-[0-9]+'), ''),
                    trim(customer_id, $WHITE_SPACE)) AS normalized
    FROM $clean_transactions
    GROUP BY customer_id),
judged AS (
    SELECT *,
           CASE WHEN customer_id IN (SELECT customer_id FROM $clean_customers
                                     WHERE acq_channel IS NOT NULL) THEN 'attributed'
                WHEN customer_id IN (SELECT customer_id FROM $clean_customers) THEN 'no_channel'
                WHEN customer_id IN (SELECT exact_id FROM $flat_profiles) THEN 'locked'
                WHEN normalized IN (SELECT buyer_id FROM $flat_profiles) THEN 'other_spelling'
                ELSE 'no_profile' END AS outcome
    FROM ids)
SELECT outcome, count(*) AS customer_ids, sum(lines)::BIGINT AS line_count,
       coalesce(sum(amount), 0) AS revenue
FROM judged
GROUP BY outcome
