-- The row count of every warehouse table.
SELECT 'raw_transactions' AS table_name, count(*) AS row_count FROM order_ledger
UNION ALL SELECT 'raw_customers', count(*) FROM customer_profiles
UNION ALL SELECT 'raw_pnl', count(*) FROM monthly_pnl
UNION ALL SELECT 'raw_sku_summary', count(*) FROM sku_catalog
UNION ALL SELECT 'raw_marketing_spend', count(*) FROM marketing_spend
UNION ALL SELECT 'master_transactions_enriched', count(*) FROM $raw_master
