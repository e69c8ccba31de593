-- How the savings from delisting change with the storage fee and the depth of the cut.
WITH scenarios AS (
    SELECT fee_scenario, unnest([10, 20, 30]) AS cut_pct, fee_factor::DOUBLE AS fee_factor
    FROM (VALUES ('half', 0.5), ('base', 1.0), ('double', 2.0)) fees(fee_scenario, fee_factor)),
repriced AS (
    SELECT *, storage_burden * fee_factor AS burden
    FROM (SELECT *, unnest([0.5, 1.0, 2.0])::DOUBLE AS fee_factor FROM $sku_contribution)),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY fee_factor) AS n,
           row_number() OVER (
               PARTITION BY fee_factor
               ORDER BY gross_margin_value - burden - return_loss_proxy, product_id, burden)
               AS place
    FROM repriced)
SELECT s.*, count(place) AS cut_rows,
       coalesce(sum(burden) + 0.25 * sum(return_loss_proxy), 0) AS total_savings,
       coalesce(sum(gross_margin_value), 0) AS forgone_gross_margin
FROM scenarios s
LEFT JOIN ranked r ON s.fee_factor = r.fee_factor AND place <= (n * cut_pct + 99) // 100
GROUP BY ALL
