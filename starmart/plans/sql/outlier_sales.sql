SELECT f.sale_id, f.product_id, f.quantity, t.typical_quantity, f.revenue,
       f.revenue / NULLIF(t.product_revenue, 0) * 100 AS revenue_share_pct
FROM fact_sales f
JOIN (SELECT product_id, median(abs(quantity::BIGINT)) AS typical_quantity, sum(revenue) AS product_revenue
      FROM fact_sales GROUP BY product_id) t ON f.product_id = t.product_id
WHERE t.typical_quantity > 0 AND abs(f.quantity::BIGINT) > 100 * t.typical_quantity
