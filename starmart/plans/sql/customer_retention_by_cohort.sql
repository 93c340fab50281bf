WITH active AS (SELECT DISTINCT customer_id, year_month FROM sales_wide
                WHERE customer_id IS NOT NULL AND calendar_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(year_month) AS cohort_month FROM active GROUP BY customer_id),
per_month AS (SELECT c.cohort_month, a.year_month, count(*)::BIGINT AS active_customers
              FROM active a JOIN cohorts c USING (customer_id) GROUP BY c.cohort_month, a.year_month),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT p.cohort_month, p.year_month,
       date_diff('month', CAST(p.cohort_month || '-01' AS DATE), CAST(p.year_month || '-01' AS DATE))::INTEGER AS months_since,
       p.active_customers, s.cohort_size, p.active_customers / s.cohort_size * 100 AS retention_pct
FROM per_month p JOIN sizes s USING (cohort_month)
ORDER BY p.cohort_month, p.year_month
