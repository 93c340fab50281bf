SELECT customer_segment, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, count(*)::BIGINT AS transactions, avg(discount) AS avg_discount
FROM sales_wide
WHERE customer_segment IS NOT NULL
GROUP BY customer_segment
ORDER BY total_revenue DESC, customer_segment
