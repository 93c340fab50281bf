SELECT customer_id, customer_name, customer_segment, coalesce(sum(revenue), 0) AS total_revenue, count(*)::BIGINT AS transactions
FROM sales_wide
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND customer_segment IS NOT NULL
GROUP BY customer_id, customer_name, customer_segment
ORDER BY total_revenue DESC, customer_id, customer_name, customer_segment LIMIT 10
