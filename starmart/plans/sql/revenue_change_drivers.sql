WITH typical AS (
  SELECT product_id, median(abs(quantity::BIGINT)) AS q FROM fact_sales GROUP BY product_id
), latest AS (
  SELECT max(year) AS y FROM sales_wide
), products AS (
  SELECT w.category, w.product_id,
         coalesce(sum(w.quantity) FILTER (w.year = y), 0) AS u, coalesce(sum(w.quantity) FILTER (w.year = y - 1), 0) AS u0,
         coalesce(sum(w.revenue) FILTER (w.year = y), 0) AS r, coalesce(sum(w.revenue) FILTER (w.year = y - 1), 0) AS r0
  FROM sales_wide w CROSS JOIN latest JOIN typical t ON w.product_id = t.product_id
  WHERE w.year IN (y, y - 1) AND w.category IS NOT NULL AND w.quantity IS NOT NULL AND w.revenue IS NOT NULL
    AND NOT (t.q > 0 AND abs(w.quantity::BIGINT) > 100 * t.q)
  GROUP BY ALL
), categories AS (
  SELECT category, sum(r0) AS prior_revenue, sum(r) AS revenue,
         CASE WHEN sum(u0) > 0 THEN (sum(u) - sum(u0)) * sum(r0) / sum(u0) END AS volume,
         coalesce(sum((r / u - r0 / u0) * u) FILTER (u > 0 AND u0 > 0), 0) AS price
  FROM products GROUP BY category
)
SELECT category, prior_revenue, revenue, round(volume, 2) AS volume_effect, round(price, 2) AS price_effect,
       round(revenue - prior_revenue - volume - price, 2) AS mix_effect
FROM categories
