-- The rows that the cleaning of each source reads, drops and delivers.
SELECT 'order_ledger' AS source_table, count(*) AS rows_in,
       (SELECT count(*) FROM $quarantine_invalid_lines) AS rows_dropped,
       (SELECT count(*) FROM $clean_transactions) AS rows_out
FROM order_ledger
UNION ALL
SELECT 'customer_profiles', count(*), count(*) FILTER (fraud_lock <> 'false'),
       (SELECT count(*) FROM $clean_customers)
FROM $flat_profiles
UNION ALL
SELECT 'sku_catalog', count(*), 0, count(*) FROM sku_catalog
UNION ALL
SELECT 'monthly_pnl', count(*), count(*) - count(pnl_month), count(DISTINCT pnl_month)
FROM monthly_pnl
UNION ALL
SELECT 'ops_log', count(*), count(*) - (SELECT count(ops_month) FROM $scan_delimited_log),
       (SELECT count(*) FROM $clean_ops_log)
FROM ops_log
UNION ALL
SELECT 'marketing_spend', count(*), count(*) FILTER (spend_month IS NULL OR channel IS NULL),
       (SELECT count(*) FROM $clean_marketing)
FROM marketing_spend
UNION ALL
SELECT 'rate_card', count(*), 0, count(*) FROM rate_card
