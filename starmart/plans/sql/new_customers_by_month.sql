WITH firsts AS (SELECT customer_id, strftime(min(calendar_date), '%Y-%m') AS first_month
                FROM sales_wide WHERE customer_id IS NOT NULL AND calendar_date IS NOT NULL
                GROUP BY customer_id)
SELECT f.first_month AS year_month, count(DISTINCT f.customer_id)::BIGINT AS new_customers,
       coalesce(sum(w.revenue), 0) AS their_revenue
FROM firsts f
JOIN sales_wide w ON w.customer_id = f.customer_id AND w.year_month = f.first_month
GROUP BY f.first_month ORDER BY year_month
