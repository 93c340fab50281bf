SELECT customer_id, coalesce(sum(revenue), 0) AS total_revenue, count(*)::BIGINT AS transactions,
       count(DISTINCT product_id)::BIGINT AS distinct_products,
       min(calendar_date) AS first_purchase, max(calendar_date) AS last_purchase
FROM sales_wide WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY customer_id
