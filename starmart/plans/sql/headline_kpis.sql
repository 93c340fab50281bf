SELECT round_even(coalesce(sum(revenue), 0) * 100, 0) / 100 AS total_revenue,
       round_even(coalesce(sum(profit), 0) * 100, 0) / 100 AS total_profit,
       round_even(coalesce(sum(cost), 0) * 100, 0) / 100 AS total_cost,
       round_even(avg(margin_pct) * 100, 0) / 100 AS avg_margin_pct,
       round_even(avg(revenue) * 100, 0) / 100 AS avg_ticket,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*)::BIGINT AS transactions,
       count(DISTINCT customer_id)::BIGINT AS unique_customers,
       count(DISTINCT product_id)::BIGINT AS products_sold
FROM sales_wide
