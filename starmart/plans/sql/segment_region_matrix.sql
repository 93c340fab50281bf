SELECT customer_segment, customer_region, coalesce(sum(revenue), 0) AS total_revenue, count(*)::BIGINT AS transactions, avg(discount) AS avg_discount
FROM sales_wide
WHERE customer_segment IS NOT NULL AND customer_region IS NOT NULL
GROUP BY customer_segment, customer_region
ORDER BY customer_segment, customer_region
