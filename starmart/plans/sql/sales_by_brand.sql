SELECT brand, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, coalesce(sum(quantity), 0)::BIGINT AS units, avg(margin_pct) AS avg_margin_pct
FROM sales_wide
WHERE brand IS NOT NULL
GROUP BY brand
ORDER BY total_revenue DESC, brand
