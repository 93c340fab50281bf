SELECT year_month, customer_region, customer_segment, category,
       coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit,
       coalesce(sum(quantity), 0) AS units, count(*) AS transactions,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS products_sold
FROM sales_wide
GROUP BY CUBE (year_month, customer_region, customer_segment, category)
HAVING (grouping(year_month) = 1 OR year_month IS NOT NULL)
   AND (grouping(customer_region) = 1 OR customer_region IS NOT NULL)
   AND (grouping(customer_segment) = 1 OR customer_segment IS NOT NULL)
   AND (grouping(category) = 1 OR category IS NOT NULL)
