WITH b AS (SELECT * FROM erp_items WHERE shopify_product_id IS NOT NULL AND shopify_product_id <> '')
SELECT kind, source_id, min(item_code) AS item_code FROM (
  SELECT 'variant' AS kind, shopify_variant_id AS source_id, item_code FROM b
  WHERE shopify_variant_id IS NOT NULL AND shopify_variant_id <> ''
  UNION ALL
  SELECT 'product', shopify_product_id, item_code FROM b
  WHERE (shopify_variant_id IS NULL OR shopify_variant_id = '') AND has_variants = 0
) GROUP BY kind, source_id
