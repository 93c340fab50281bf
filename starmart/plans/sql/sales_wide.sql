-- The 31-column analysis table: every sale left-joined to each dimension row with its key.
SELECT f.sale_id, f.date_id, f.customer_id, f.product_id, f.seller_id, f.quantity,
       f.unit_price, f.discount, f.cost, f.revenue, f.profit,
       c.name AS customer_name, c.region AS customer_region, c.segment AS customer_segment,
       p.name AS product_name, p.category, p.subcategory, p.brand,
       s.name AS seller_name, s.region AS seller_region, s.zone AS seller_zone,
       d.calendar_date, d.year, d.quarter, d.month, d.month_name, d.day_name, d.is_weekend,
       round_even(f.profit / NULLIF(f.revenue, 0) * 100 * 100, 0) / 100 AS margin_pct,
       coalesce(f.discount > 0, false) AS had_discount,
       strftime(d.calendar_date, '%Y-%m') AS year_month
FROM fact_sales f
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_seller s ON f.seller_id = s.seller_id
LEFT JOIN dim_date d ON f.date_id = d.date_id
