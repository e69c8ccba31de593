-- The months with the highest and the lowest operating profit.
WITH rated AS (
    SELECT pnl_month, estimated_operating_profit
    FROM $monthly_operating_profit
    WHERE estimated_operating_profit IS NOT NULL)
(SELECT 'best' AS extreme, * FROM rated ORDER BY estimated_operating_profit DESC, pnl_month LIMIT 1)
UNION ALL
(SELECT 'worst', * FROM rated ORDER BY estimated_operating_profit, pnl_month LIMIT 1)
