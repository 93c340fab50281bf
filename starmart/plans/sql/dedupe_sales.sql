WITH v AS (SELECT DISTINCT sale_id, date_id, customer_id, product_id, seller_id, quantity,
                  unit_price, discount, cost, revenue, profit FROM fact_sales),
n AS (SELECT *, count(*) OVER (PARTITION BY sale_id) AS versions FROM v)
SELECT sale_id, date_id, customer_id, product_id, seller_id, quantity, unit_price, discount,
       cost, revenue, profit
FROM n WHERE versions = 1 ORDER BY sale_id
