SELECT product_id, product_name, category, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, coalesce(sum(quantity), 0)::BIGINT AS units
FROM sales_wide
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
GROUP BY product_id, product_name, category
ORDER BY total_revenue DESC, product_id, product_name, category LIMIT 10
