SELECT 'quantity_nonpositive' AS rule, count(*) FILTER (WHERE quantity <= 0)::BIGINT AS violations,
       count(*) FILTER (WHERE quantity <= 0) = 0 AS passed
FROM sales_wide
