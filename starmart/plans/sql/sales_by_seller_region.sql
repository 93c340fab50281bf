SELECT seller_region, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, count(*)::BIGINT AS transactions
FROM sales_wide
WHERE seller_region IS NOT NULL
GROUP BY seller_region
ORDER BY total_revenue DESC, seller_region
