-- The loss-making months and the worst EBITDA margin of each year.
SELECT left(pnl_month, 4) AS pnl_year, count(*) AS month_count,
       count(*) FILTER (ebitda < -1e-9) AS negative_months,
       min(ebitda_margin_pct) AS worst_ebitda_margin
FROM $clean_pnl
GROUP BY ALL
