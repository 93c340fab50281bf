SELECT product_id, unit_cost, list_price,
       (list_price::VARCHAR::DECIMAL(16,6) - unit_cost::VARCHAR::DECIMAL(16,6))::DOUBLE
         / NULLIF(unit_cost::VARCHAR::DECIMAL(16,6)::DOUBLE, 0) * 100 AS markup_pct
FROM dim_product
WHERE unit_cost IS NULL OR list_price IS NULL
   OR list_price::VARCHAR::DECIMAL(16,6) < round(unit_cost::VARCHAR::DECIMAL(16,6) * 1.20, 2)
   OR list_price::VARCHAR::DECIMAL(16,6) > round(unit_cost::VARCHAR::DECIMAL(16,6) * 1.60, 2)
