SELECT * FROM (
  SELECT product_id, product_name, category, coalesce(sum(revenue), 0) AS total_revenue,
         coalesce(sum(profit), 0) AS total_profit, count(*)::BIGINT AS transactions
  FROM sales_wide
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
  GROUP BY product_id, product_name, category)
WHERE total_profit < 0 ORDER BY product_id, product_name, category
