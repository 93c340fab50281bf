SELECT f.product_id, count(*)::BIGINT AS priced_sales,
       count(*) FILTER (WHERE f.unit_price < p.list_price)::BIGINT AS below_list,
       count(*) FILTER (WHERE f.unit_price < p.list_price) / count(*) * 100 AS below_list_pct,
       avg((f.unit_price - p.list_price) / NULLIF(p.list_price, 0) * 100) AS mean_drift_pct
FROM fact_sales f
JOIN (SELECT product_id, min(list_price) AS list_price FROM dim_product GROUP BY product_id) p
  ON f.product_id = p.product_id
WHERE f.unit_price IS NOT NULL AND p.list_price IS NOT NULL
GROUP BY f.product_id ORDER BY f.product_id
