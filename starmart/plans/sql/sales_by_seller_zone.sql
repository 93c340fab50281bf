SELECT seller_region, seller_zone, coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit, count(*)::BIGINT AS transactions
FROM sales_wide
WHERE seller_region IS NOT NULL AND seller_zone IS NOT NULL
GROUP BY seller_region, seller_zone
ORDER BY seller_region, seller_zone
