WITH raw AS (
  SELECT 'customer_region' AS attribute, region AS value FROM dim_customer
  UNION ALL SELECT 'customer_segment', segment FROM dim_customer
  UNION ALL SELECT 'category', category FROM dim_product
  UNION ALL SELECT 'subcategory', subcategory FROM dim_product
  UNION ALL SELECT 'brand', brand FROM dim_product
  UNION ALL SELECT 'seller_region', region FROM dim_seller
  UNION ALL SELECT 'seller_zone', zone FROM dim_seller
), counted AS (
  SELECT attribute, value, lower(trim(nfc_normalize(value))) AS form, count(*) AS n
  FROM raw WHERE value IS NOT NULL GROUP BY ALL
), labelled AS (
  SELECT attribute, value,
         trim(nfc_normalize(first_value(value) OVER (PARTITION BY attribute, form ORDER BY n DESC, value))) AS label
  FROM counted
), sold AS (
  SELECT attribute, value, sum(revenue) AS revenue, count(*) AS n FROM (
    SELECT revenue, unnest(['customer_region', 'customer_segment', 'category', 'subcategory', 'brand', 'seller_region', 'seller_zone']) AS attribute,
           unnest([customer_region, customer_segment, category, subcategory, brand, seller_region, seller_zone]) AS value
    FROM sales_wide)
  GROUP BY ALL
)
SELECT l.attribute, l.label, count(*) AS spellings, coalesce(sum(s.revenue), 0) AS total_revenue, coalesce(sum(s.n), 0) AS transactions
FROM labelled l LEFT JOIN sold s ON l.attribute = s.attribute AND l.value = s.value
GROUP BY l.attribute, l.label
