WITH b AS (
  SELECT sale_id, customer_segment, discount,
         CASE customer_segment WHEN 'Corporativo' THEN 0.05 WHEN 'PYME' THEN 0.02 ELSE 0.00 END::DOUBLE AS band_low,
         CASE customer_segment WHEN 'Corporativo' THEN 0.20 WHEN 'PYME' THEN 0.10 ELSE 0.05 END::DOUBLE AS band_high
  FROM sales_wide WHERE discount IS NOT NULL)
SELECT * FROM b WHERE discount < band_low OR discount > band_high
