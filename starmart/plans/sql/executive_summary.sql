WITH h AS (
  SELECT round_even(coalesce(sum(revenue), 0) * 100, 0) / 100 AS total_revenue,
         round_even(coalesce(sum(profit), 0) * 100, 0) / 100 AS total_profit,
         round_even(coalesce(sum(cost), 0) * 100, 0) / 100 AS total_cost,
         round_even(avg(margin_pct) * 100, 0) / 100 AS avg_margin_pct,
         round_even(avg(revenue) * 100, 0) / 100 AS avg_ticket,
         coalesce(sum(quantity), 0)::DOUBLE AS units,
         count(*)::DOUBLE AS transactions,
         count(DISTINCT customer_id)::DOUBLE AS unique_customers,
         count(DISTINCT product_id)::DOUBLE AS products_sold
  FROM sales_wide)
SELECT 1 AS position, 'total_revenue' AS kpi, total_revenue AS value, true AS is_currency FROM h
UNION ALL SELECT 2, 'total_profit', total_profit, true FROM h
UNION ALL SELECT 3, 'total_cost', total_cost, true FROM h
UNION ALL SELECT 4, 'avg_margin_pct', avg_margin_pct, false FROM h
UNION ALL SELECT 5, 'avg_ticket', avg_ticket, true FROM h
UNION ALL SELECT 6, 'units', units, false FROM h
UNION ALL SELECT 7, 'transactions', transactions, false FROM h
UNION ALL SELECT 8, 'unique_customers', unique_customers, false FROM h
UNION ALL SELECT 9, 'products_sold', products_sold, false FROM h
ORDER BY position
