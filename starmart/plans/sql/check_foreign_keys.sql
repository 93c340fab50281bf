SELECT * FROM (
  SELECT 'date_id' AS fk_column, date_id AS key_value, count(*)::BIGINT AS rows FROM fact_sales
  WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date) GROUP BY date_id
  UNION ALL SELECT 'customer_id', customer_id, count(*) FROM fact_sales
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY customer_id
  UNION ALL SELECT 'product_id', product_id, count(*) FROM fact_sales
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY product_id
  UNION ALL SELECT 'seller_id', seller_id, count(*) FROM fact_sales
  WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_seller) GROUP BY seller_id)
ORDER BY fk_column, key_value
