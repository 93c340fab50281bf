SELECT year_month, category, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, coalesce(sum(quantity), 0)::BIGINT AS units
FROM sales_wide
WHERE year_month IS NOT NULL AND category IS NOT NULL
GROUP BY year_month, category
ORDER BY year_month, category
