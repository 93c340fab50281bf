-- Recency, frequency and monetary scores 1..5: floor(5 * (customers with a smaller value) / customers with a value) + 1.
WITH c AS (
    SELECT customer_id, max(calendar_date) AS last_purchase, count(*)::BIGINT AS transactions,
           coalesce(sum(revenue), 0) AS total_revenue, round(coalesce(sum(revenue), 0), 2) AS monetary
    FROM sales_wide WHERE customer_id IS NOT NULL GROUP BY customer_id
), s AS (
    SELECT customer_id, last_purchase, transactions, total_revenue,
           CASE WHEN last_purchase IS NOT NULL THEN
               (floor(5.0 * (rank() OVER (ORDER BY last_purchase NULLS LAST) - 1)
                      / count(last_purchase) OVER ()) + 1)::INTEGER END AS recency_score,
           (floor(5.0 * (rank() OVER (ORDER BY transactions) - 1) / count(*) OVER ()) + 1)::INTEGER
               AS frequency_score,
           (floor(5.0 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) + 1)::INTEGER
               AS monetary_score
    FROM c
)
SELECT customer_id, last_purchase, transactions, total_revenue, recency_score, frequency_score,
       monetary_score,
       CASE WHEN recency_score IS NOT NULL
            THEN recency_score::VARCHAR || frequency_score::VARCHAR || monetary_score::VARCHAR END AS rfm_score
FROM s ORDER BY customer_id
