WITH m AS (SELECT year_month, coalesce(sum(revenue), 0) AS total_revenue FROM sales_wide
           WHERE year_month IS NOT NULL GROUP BY year_month)
SELECT year_month, total_revenue,
       sum(total_revenue) OVER (PARTITION BY substr(year_month, 1, 4) ORDER BY year_month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue,
       sum(total_revenue) OVER (ORDER BY year_month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM m ORDER BY year_month
