WITH m AS (SELECT month, min(month_name) AS month_name, count(*)::BIGINT AS transactions,
                  coalesce(sum(revenue), 0) AS total_revenue
           FROM sales_wide WHERE month IS NOT NULL GROUP BY month)
SELECT month::INTEGER AS month, month_name, transactions, total_revenue,
       transactions / sum(transactions) OVER () * 100 AS share_transactions_pct,
       total_revenue / NULLIF(sum(total_revenue) OVER (), 0) * 100 AS share_revenue_pct
FROM m ORDER BY month
