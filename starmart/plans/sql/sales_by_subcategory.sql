SELECT category, subcategory, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, coalesce(sum(quantity), 0)::BIGINT AS units
FROM sales_wide
WHERE category IS NOT NULL AND subcategory IS NOT NULL
GROUP BY category, subcategory
ORDER BY category, total_revenue DESC, subcategory
