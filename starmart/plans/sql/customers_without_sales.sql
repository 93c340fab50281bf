SELECT DISTINCT customer_id FROM dim_customer
WHERE customer_id NOT IN (SELECT customer_id FROM fact_sales WHERE customer_id IS NOT NULL)
ORDER BY customer_id
