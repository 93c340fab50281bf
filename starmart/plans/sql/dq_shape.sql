SELECT count(*)::BIGINT AS row_count, 31::INTEGER AS column_count FROM sales_wide
