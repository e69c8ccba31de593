-- Operating profit by each month's first filing, and how often the month was filed.
SELECT pnl_month, gross_revenue, actual_net_revenue, monthly_labor_cost, warehouse_rent,
       actual_net_revenue - monthly_labor_cost - warehouse_rent AS estimated_operating_profit,
       filings AS source_rows_for_month
FROM $first_filings
