WITH j AS (
  SELECT f.sale_id, f.product_id,
         round(f.quantity::DECIMAL(38,0) * p.unit_cost::VARCHAR::DECIMAL(16,6)::DECIMAL(38,6), 2) AS c,
         round(f.unit_price::VARCHAR::DECIMAL(16,6)::DECIMAL(38,6)
               * (1 - f.discount::VARCHAR::DECIMAL(9,6))::DECIMAL(38,6) * f.quantity::DECIMAL(38,0), 2) AS r
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id)
SELECT sale_id, product_id, TRY_CAST(c AS DECIMAL(20,2)) AS expected_cost, TRY_CAST(r AS DECIMAL(20,2)) AS expected_revenue,
       TRY_CAST(r - c AS DECIMAL(20,2)) AS expected_profit
FROM j
