WITH days AS (SELECT date_id, min(calendar_date) AS calendar_date FROM dim_date GROUP BY date_id),
d AS (SELECT sale_id, calendar_date, strftime(calendar_date, '%Y-%m') AS year_month,
             max(calendar_date) OVER (ORDER BY sale_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM fact_sales JOIN days USING (date_id) WHERE calendar_date IS NOT NULL AND sale_id IS NOT NULL)
SELECT year_month, count(*)::BIGINT AS late_sales, avg(date_diff('day', calendar_date, latest_before)) AS mean_days_late,
       max(date_diff('day', calendar_date, latest_before))::INTEGER AS max_days_late
FROM d WHERE calendar_date < latest_before
GROUP BY year_month ORDER BY year_month
