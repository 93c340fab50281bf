SELECT * FROM (
  SELECT 'dim_customer' AS table_name, customer_id AS key_value, count(*)::BIGINT AS rows FROM dim_customer GROUP BY customer_id
  UNION ALL SELECT 'dim_product', product_id, count(*) FROM dim_product GROUP BY product_id
  UNION ALL SELECT 'dim_seller', seller_id, count(*) FROM dim_seller GROUP BY seller_id
  UNION ALL SELECT 'dim_date', date_id, count(*) FROM dim_date GROUP BY date_id
  UNION ALL SELECT 'fact_sales', sale_id, count(*) FROM fact_sales GROUP BY sale_id)
WHERE rows > 1 OR key_value IS NULL
ORDER BY table_name, key_value
