WITH g AS (
  SELECT product_id, product_name, category, coalesce(sum(revenue), 0) AS total_revenue,
         coalesce(sum(quantity), 0)::BIGINT AS units
  FROM sales_wide
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
  GROUP BY product_id, product_name, category),
r AS (SELECT *, row_number() OVER (PARTITION BY category
                                   ORDER BY total_revenue DESC, product_id, product_name) AS rank
      FROM g)
SELECT category, rank::INTEGER AS rank, product_id, product_name, total_revenue, units
FROM r WHERE rank <= 3 ORDER BY category, rank
