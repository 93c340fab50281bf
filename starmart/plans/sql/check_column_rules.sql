SELECT * FROM (
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL)::BIGINT AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 100) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'email', 'max_length', count(*) FILTER (WHERE length(email) > 100) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'phone', 'max_length', count(*) FILTER (WHERE length(phone) > 20) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'city', 'max_length', count(*) FILTER (WHERE length(city) > 50) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'region', 'max_length', count(*) FILTER (WHERE length(region) > 50) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'segment', 'max_length', count(*) FILTER (WHERE length(segment) > 30) FROM dim_customer
UNION ALL SELECT 'dim_product' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS violations FROM dim_product
UNION ALL SELECT 'dim_product' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL)::BIGINT AS violations FROM dim_product
UNION ALL SELECT 'dim_product', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 100) FROM dim_product
UNION ALL SELECT 'dim_product', 'category', 'max_length', count(*) FILTER (WHERE length(category) > 50) FROM dim_product
UNION ALL SELECT 'dim_product', 'subcategory', 'max_length', count(*) FILTER (WHERE length(subcategory) > 50) FROM dim_product
UNION ALL SELECT 'dim_product', 'brand', 'max_length', count(*) FILTER (WHERE length(brand) > 50) FROM dim_product
UNION ALL SELECT 'dim_product', 'unit_cost', 'decimal_fit', count(*) FILTER (WHERE unit_cost IS NOT NULL AND (TRY_CAST(unit_cost::VARCHAR AS DECIMAL(38,18)) IS NULL OR TRY_CAST(unit_cost::VARCHAR AS DECIMAL(38,18)) <> round(TRY_CAST(unit_cost::VARCHAR AS DECIMAL(38,18)), 2) OR abs(TRY_CAST(unit_cost::VARCHAR AS DECIMAL(38,18))) >= 100000000)) FROM dim_product
UNION ALL SELECT 'dim_product', 'list_price', 'decimal_fit', count(*) FILTER (WHERE list_price IS NOT NULL AND (TRY_CAST(list_price::VARCHAR AS DECIMAL(38,18)) IS NULL OR TRY_CAST(list_price::VARCHAR AS DECIMAL(38,18)) <> round(TRY_CAST(list_price::VARCHAR AS DECIMAL(38,18)), 2) OR abs(TRY_CAST(list_price::VARCHAR AS DECIMAL(38,18))) >= 100000000)) FROM dim_product
UNION ALL SELECT 'dim_seller' AS table_name, 'seller_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS violations FROM dim_seller
UNION ALL SELECT 'dim_seller' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL)::BIGINT AS violations FROM dim_seller
UNION ALL SELECT 'dim_seller', 'name', 'max_length', count(*) FILTER (WHERE length(name) > 100) FROM dim_seller
UNION ALL SELECT 'dim_seller', 'email', 'max_length', count(*) FILTER (WHERE length(email) > 100) FROM dim_seller
UNION ALL SELECT 'dim_seller', 'region', 'max_length', count(*) FILTER (WHERE length(region) > 50) FROM dim_seller
UNION ALL SELECT 'dim_seller', 'zone', 'max_length', count(*) FILTER (WHERE length(zone) > 50) FROM dim_seller
UNION ALL SELECT 'dim_date' AS table_name, 'date_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_id IS NULL)::BIGINT AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'calendar_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE calendar_date IS NULL)::BIGINT AS violations FROM dim_date
UNION ALL SELECT 'dim_date', 'month_name', 'max_length', count(*) FILTER (WHERE length(month_name) > 20) FROM dim_date
UNION ALL SELECT 'dim_date', 'day_name', 'max_length', count(*) FILTER (WHERE length(day_name) > 20) FROM dim_date
UNION ALL SELECT 'fact_sales' AS table_name, 'sale_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE sale_id IS NULL)::BIGINT AS violations FROM fact_sales
UNION ALL SELECT 'fact_sales', 'unit_price', 'decimal_fit', count(*) FILTER (WHERE unit_price IS NOT NULL AND (TRY_CAST(unit_price::VARCHAR AS DECIMAL(38,18)) IS NULL OR TRY_CAST(unit_price::VARCHAR AS DECIMAL(38,18)) <> round(TRY_CAST(unit_price::VARCHAR AS DECIMAL(38,18)), 2) OR abs(TRY_CAST(unit_price::VARCHAR AS DECIMAL(38,18))) >= 100000000)) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'discount', 'decimal_fit', count(*) FILTER (WHERE discount IS NOT NULL AND (TRY_CAST(discount::VARCHAR AS DECIMAL(38,18)) IS NULL OR TRY_CAST(discount::VARCHAR AS DECIMAL(38,18)) <> round(TRY_CAST(discount::VARCHAR AS DECIMAL(38,18)), 2) OR abs(TRY_CAST(discount::VARCHAR AS DECIMAL(38,18))) >= 1000)) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'cost', 'decimal_fit', count(*) FILTER (WHERE cost IS NOT NULL AND (TRY_CAST(cost::VARCHAR AS DECIMAL(38,18)) IS NULL OR TRY_CAST(cost::VARCHAR AS DECIMAL(38,18)) <> round(TRY_CAST(cost::VARCHAR AS DECIMAL(38,18)), 2) OR abs(TRY_CAST(cost::VARCHAR AS DECIMAL(38,18))) >= 100000000)) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'revenue', 'decimal_fit', count(*) FILTER (WHERE revenue IS NOT NULL AND (TRY_CAST(revenue::VARCHAR AS DECIMAL(38,18)) IS NULL OR TRY_CAST(revenue::VARCHAR AS DECIMAL(38,18)) <> round(TRY_CAST(revenue::VARCHAR AS DECIMAL(38,18)), 2) OR abs(TRY_CAST(revenue::VARCHAR AS DECIMAL(38,18))) >= 100000000)) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'profit', 'decimal_fit', count(*) FILTER (WHERE profit IS NOT NULL AND (TRY_CAST(profit::VARCHAR AS DECIMAL(38,18)) IS NULL OR TRY_CAST(profit::VARCHAR AS DECIMAL(38,18)) <> round(TRY_CAST(profit::VARCHAR AS DECIMAL(38,18)), 2) OR abs(TRY_CAST(profit::VARCHAR AS DECIMAL(38,18))) >= 100000000)) FROM fact_sales
) WHERE violations > 0 ORDER BY table_name, column_name, rule
