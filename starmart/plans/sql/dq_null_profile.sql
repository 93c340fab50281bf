SELECT column_name, null_count FROM (
SELECT 1 AS pos, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 2 AS pos, 'date_id' AS column_name, count(*) FILTER (WHERE date_id IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 3 AS pos, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 4 AS pos, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 5 AS pos, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 6 AS pos, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 7 AS pos, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price))::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 8 AS pos, 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL OR isnan(discount))::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 9 AS pos, 'cost' AS column_name, count(*) FILTER (WHERE cost IS NULL OR isnan(cost))::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 10 AS pos, 'revenue' AS column_name, count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue))::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 11 AS pos, 'profit' AS column_name, count(*) FILTER (WHERE profit IS NULL OR isnan(profit))::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 12 AS pos, 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 13 AS pos, 'customer_region' AS column_name, count(*) FILTER (WHERE customer_region IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 14 AS pos, 'customer_segment' AS column_name, count(*) FILTER (WHERE customer_segment IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 15 AS pos, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 16 AS pos, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 17 AS pos, 'subcategory' AS column_name, count(*) FILTER (WHERE subcategory IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 18 AS pos, 'brand' AS column_name, count(*) FILTER (WHERE brand IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 19 AS pos, 'seller_name' AS column_name, count(*) FILTER (WHERE seller_name IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 20 AS pos, 'seller_region' AS column_name, count(*) FILTER (WHERE seller_region IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 21 AS pos, 'seller_zone' AS column_name, count(*) FILTER (WHERE seller_zone IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 22 AS pos, 'calendar_date' AS column_name, count(*) FILTER (WHERE calendar_date IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 23 AS pos, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 24 AS pos, 'quarter' AS column_name, count(*) FILTER (WHERE quarter IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 25 AS pos, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 26 AS pos, 'month_name' AS column_name, count(*) FILTER (WHERE month_name IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 27 AS pos, 'day_name' AS column_name, count(*) FILTER (WHERE day_name IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 28 AS pos, 'is_weekend' AS column_name, count(*) FILTER (WHERE is_weekend IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 29 AS pos, 'margin_pct' AS column_name, count(*) FILTER (WHERE margin_pct IS NULL OR isnan(margin_pct))::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 30 AS pos, 'had_discount' AS column_name, count(*) FILTER (WHERE had_discount IS NULL)::BIGINT AS null_count FROM sales_wide
UNION ALL SELECT 31 AS pos, 'year_month' AS column_name, count(*) FILTER (WHERE year_month IS NULL)::BIGINT AS null_count FROM sales_wide
) WHERE null_count > 0 ORDER BY pos
