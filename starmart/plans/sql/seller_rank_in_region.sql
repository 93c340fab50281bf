WITH g AS (
  SELECT seller_id, seller_name, seller_region, coalesce(sum(revenue), 0) AS total_revenue,
         count(*)::BIGINT AS transactions
  FROM sales_wide
  WHERE seller_id IS NOT NULL AND seller_name IS NOT NULL AND seller_region IS NOT NULL
  GROUP BY seller_id, seller_name, seller_region)
SELECT seller_region, seller_id, seller_name, total_revenue, transactions,
       row_number() OVER (PARTITION BY seller_region
                          ORDER BY total_revenue DESC, seller_id, seller_name)::INTEGER AS rank,
       total_revenue / NULLIF(sum(total_revenue) OVER (PARTITION BY seller_region), 0) * 100 AS share_pct
FROM g ORDER BY seller_region, rank
