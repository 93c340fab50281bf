WITH y AS (SELECT year, coalesce(sum(revenue), 0) AS total_revenue FROM sales_wide
           WHERE year IS NOT NULL GROUP BY year)
SELECT y.year, y.total_revenue, p.total_revenue AS prior_revenue,
       (y.total_revenue - p.total_revenue) / NULLIF(p.total_revenue, 0) * 100 AS growth_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1
ORDER BY y.year
