WITH v AS (SELECT sale_id, date_id, customer_id, product_id, seller_id, quantity, unit_price,
                  discount, cost, revenue, profit, count(*) AS copies
           FROM fact_sales GROUP BY ALL)
SELECT sale_id, sum(copies)::BIGINT AS copies, count(*)::BIGINT AS versions
FROM v GROUP BY sale_id HAVING sum(copies) > 1 ORDER BY sale_id
