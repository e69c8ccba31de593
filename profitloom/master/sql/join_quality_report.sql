-- How many master rows lack the key customer and product attributes.
WITH counted AS (
    SELECT count(*) AS master_rows,
           [count(acq_channel), count(loyalty_tier), count(gross_margin_pct),
            count(inventory_cost_burden)] AS filled
    FROM $build_master),
listed AS (
    SELECT unnest(['acq_channel', 'loyalty_tier', 'gross_margin_pct', 'inventory_cost_burden'])
               AS column_name,
           master_rows - unnest(filled) AS null_count, master_rows
    FROM counted)
SELECT *, 100 * null_count / nullif(master_rows, 0) AS null_pct FROM listed
