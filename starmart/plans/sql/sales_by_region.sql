SELECT customer_region, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, count(*)::BIGINT AS transactions
FROM sales_wide
WHERE customer_region IS NOT NULL
GROUP BY customer_region
ORDER BY total_revenue DESC, customer_region
