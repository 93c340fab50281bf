SELECT year, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, coalesce(sum(quantity), 0)::BIGINT AS units, count(*)::BIGINT AS transactions
FROM sales_wide
WHERE year IS NOT NULL
GROUP BY year
ORDER BY year
