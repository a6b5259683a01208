WITH cp AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, status ASC NULLS FIRST) AS rn_
    FROM shop_products) WHERE rn_ = 1 AND status = 'ACTIVE'
), gifts AS (
  SELECT 'gid://shopify/Product/' || product_id AS gid, recurring FROM gift_products
), p AS (
  SELECT cp.*, g.gid IS NOT NULL AS is_gift, coalesce(g.recurring, false) AS is_recurring,
         len(list_filter(coalesce(variants.edges, []), lambda e: e.node IS NOT NULL)) AS n_var,
         list_filter(list_transform(coalesce(options, []), lambda o: coalesce(o.name, '')), lambda n: n <> 'Title') AS real_options,
         regexp_replace(productType, '^\s+|\s+$', '', 'g') AS ptype
  FROM cp LEFT JOIN gifts g ON g.gid = cp.id
), c AS (
  SELECT *,
         coalesce(nullif(regexp_replace(regexp_replace(lower(regexp_replace(coalesce(coalesce(nullif(handle, ''), nullif(regexp_extract(id, '([0-9]+)$', 1), ''), title), ''), '^\s+|\s+$', '', 'g')), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), ''), 'item') AS code,
         CASE WHEN is_gift THEN 'Donation'
              WHEN ptype IN ('Merch', 'Apparel', 'T-Shirt') THEN 'Merch'
              WHEN ptype IN ('Devices', 'Services', 'Education', 'Gift Cards') THEN ptype
              WHEN coalesce(ptype, '') <> '' THEN ptype ELSE 'Products' END AS item_group
  FROM p
), by_product AS (
  SELECT shopify_product_id, min(item_code) AS existing_code FROM erp_items
  WHERE shopify_product_id IS NOT NULL AND coalesce(shopify_variant_id, '') = ''
  GROUP BY shopify_product_id
), plan AS (
  SELECT c.*, b.existing_code,
         CASE WHEN b.existing_code IS NOT NULL THEN 'update'
              WHEN c.code IN (SELECT item_code FROM erp_items) THEN 'link'
              ELSE 'insert' END AS action
  FROM c LEFT JOIN by_product b ON b.shopify_product_id = c.id
)
SELECT id AS product_id,
       CASE WHEN action = 'update' THEN existing_code ELSE code END AS item_code,
       list_filter(variants.edges, lambda e: e.node IS NOT NULL)[1].node.id AS price_variant_id,
       CAST(coalesce(try_cast(list_filter(variants.edges, lambda e: e.node IS NOT NULL)[1].node.price AS DECIMAL(20,6)), 0) AS DOUBLE) AS price
FROM plan
WHERE n_var > 1 AND len(real_options) > 0 AND action IN ('update', 'link')
  AND (CASE WHEN action = 'update' THEN existing_code ELSE code END) IN (SELECT item_code FROM erp_items WHERE has_variants = 0)
