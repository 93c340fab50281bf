SELECT f.sale_id, f.product_id, f.unit_price, p.list_price,
       (f.unit_price - p.list_price) / NULLIF(p.list_price, 0) * 100 AS drift_pct
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
WHERE f.unit_price IS NOT NULL AND p.list_price IS NOT NULL AND f.unit_price <> p.list_price
