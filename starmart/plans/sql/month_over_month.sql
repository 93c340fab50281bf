WITH m AS (SELECT year_month, coalesce(sum(revenue), 0) AS total_revenue FROM sales_wide
           WHERE year_month IS NOT NULL GROUP BY year_month)
SELECT m.year_month, m.total_revenue, p.total_revenue AS prev_revenue,
       (m.total_revenue - p.total_revenue) / NULLIF(p.total_revenue, 0) * 100 AS change_pct
FROM m LEFT JOIN m p
  ON p.year_month = strftime(CAST(m.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
ORDER BY m.year_month
