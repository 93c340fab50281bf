SELECT seller_id, seller_name, seller_region, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, count(*)::BIGINT AS transactions
FROM sales_wide
WHERE seller_id IS NOT NULL AND seller_name IS NOT NULL AND seller_region IS NOT NULL
GROUP BY seller_id, seller_name, seller_region
ORDER BY total_revenue DESC, seller_id, seller_name, seller_region LIMIT 10
