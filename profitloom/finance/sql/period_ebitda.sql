-- Net revenue, and profit after marketing and storage, over all filed months.
SELECT pnl_months, total_net_revenue, total_ebitda_proxy, ebitda_margin_pct FROM $board_summary
