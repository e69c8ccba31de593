-- The savings and margin uplift from delisting the worst fifth of the catalog.
WITH savings AS (
    SELECT (SELECT count(*) FROM $sku_contribution) AS sku_rows, count(*) AS cut_rows,
           coalesce(sum(storage_burden), 0) AS storage_savings,
           0.25 * coalesce(sum(return_loss_proxy), 0) AS return_savings,
           storage_savings + return_savings AS total_savings,
           (SELECT coalesce(sum(actual_net_revenue), 0) FROM $first_filings) AS total_net_revenue
    FROM $bottom_fraction_skus)
SELECT *, 100 * total_savings / greatest(total_net_revenue, 1e-9) AS margin_uplift_pts FROM savings
