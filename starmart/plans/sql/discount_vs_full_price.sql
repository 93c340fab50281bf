SELECT had_discount, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, count(*)::BIGINT AS transactions, avg(margin_pct) AS avg_margin_pct
FROM sales_wide
WHERE had_discount IS NOT NULL
GROUP BY had_discount
ORDER BY had_discount
