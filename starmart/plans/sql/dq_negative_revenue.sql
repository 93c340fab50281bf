SELECT 'revenue_negative' AS rule, count(*) FILTER (WHERE revenue < 0)::BIGINT AS violations,
       count(*) FILTER (WHERE revenue < 0) = 0 AS passed
FROM sales_wide
