SELECT category, customer_region, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, coalesce(sum(quantity), 0)::BIGINT AS units
FROM sales_wide
WHERE category IS NOT NULL AND customer_region IS NOT NULL
GROUP BY category, customer_region
ORDER BY category, customer_region
