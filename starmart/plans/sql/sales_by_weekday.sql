SELECT day_name, is_weekend, coalesce(sum(revenue), 0) AS total_revenue, count(*)::BIGINT AS transactions, avg(revenue) AS avg_ticket
FROM sales_wide
WHERE day_name IS NOT NULL AND is_weekend IS NOT NULL
GROUP BY day_name, is_weekend
ORDER BY list_position(['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'], day_name), day_name, is_weekend
