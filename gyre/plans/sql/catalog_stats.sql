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
), deg AS (
  SELECT id AS product_id,
         CASE WHEN action = 'update' THEN existing_code ELSE code END AS item_code,
         coalesce(try_cast(list_filter(variants.edges, lambda e: e.node IS NOT NULL)[1].node.price AS DECIMAL(20,6)), 0) AS price
  FROM plan
  WHERE n_var > 1 AND len(real_options) > 0 AND action IN ('update', 'link')
    AND (CASE WHEN action = 'update' THEN existing_code ELSE code END) IN (SELECT item_code FROM erp_items WHERE has_variants = 0)
), v AS (
  SELECT c.*, e.node AS n, vi - 1 AS vpos, regexp_replace(coalesce(e.node.sku, ''), '^\s+|\s+$', '', 'g') AS tsku
  FROM c, unnest(c.variants.edges) WITH ORDINALITY AS t(e, vi)
  WHERE e.node IS NOT NULL AND n_var > 1 AND len(real_options) > 0
), vitems AS (
  SELECT n.id AS variant_id, id AS product_id,
         code || '-' || CASE WHEN tsku <> ''
                             THEN coalesce(nullif(regexp_replace(regexp_replace(lower(tsku), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), ''), 'item')
                             ELSE regexp_extract(n.id, '([0-9]+)$', 1) END AS item_code,
         code AS variant_of,
         CASE WHEN n.title IS NULL OR n.title = '' OR n.title = 'Default Title' THEN title
              ELSE title || ' - ' || n.title END AS item_name,
         list_transform(list_filter(coalesce(n.selectedOptions, []), lambda o: coalesce(o.name, '') <> 'Title'),
           lambda o: coalesce(o.name, '') || '=' ||
             CASE WHEN regexp_replace(coalesce(o.value, ''), '^\s+|\s+$', '', 'g') = '' THEN ''
                  WHEN regexp_replace(coalesce(o.value, ''), '^\s+|\s+$', '', 'g') = upper(regexp_replace(coalesce(o.value, ''), '^\s+|\s+$', '', 'g'))
                    THEN regexp_replace(coalesce(o.value, ''), '^\s+|\s+$', '', 'g')
                  ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(coalesce(o.value, ''), '^\s+|\s+$', '', 'g')), '\p{L}+|[^\p{L}]+'),
                         lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || r[2:] ELSE r END), '')
             END) AS attributes,
         item_group,
         status = 'ARCHIVED' AS disabled,
         tsku AS sku,
         regexp_replace(coalesce(n.barcode, ''), '^\s+|\s+$', '', 'g') AS barcode,
         vpos, coalesce(try_cast(n.price AS DECIMAL(20,6)), 0) AS vprice
  FROM v
), by_variant AS (
  SELECT shopify_variant_id, min(item_code) AS existing_code FROM erp_items
  WHERE shopify_variant_id IS NOT NULL AND shopify_variant_id <> '' GROUP BY shopify_variant_id
), vplan AS (
  SELECT vi.*, b.existing_code,
         CASE WHEN b.existing_code IS NOT NULL THEN 'update'
              WHEN row_number() OVER (PARTITION BY vi.item_code, b.existing_code IS NULL ORDER BY vi.product_id, vi.vpos) = 1 THEN 'insert'
              ELSE 'reject' END AS action
  FROM vitems vi LEFT JOIN by_variant b ON b.shopify_variant_id = vi.variant_id
  WHERE vi.product_id NOT IN (SELECT product_id FROM deg)
)
, priced AS (
  SELECT CASE WHEN action = 'update' THEN existing_code ELSE code END AS item_code,
         coalesce(try_cast(list_filter(variants.edges, lambda e: e.node IS NOT NULL)[1].node.price AS DECIMAL(20,6)), 0) AS rate
  FROM plan WHERE NOT (n_var > 1 AND len(real_options) > 0) AND n_var > 0
  UNION ALL SELECT item_code, price FROM deg
  UNION ALL SELECT coalesce(existing_code, item_code), vprice FROM vplan WHERE action <> 'reject'
), existing AS (
  SELECT item_code, arg_min(price_list_rate, name) AS rate, arg_min(currency, name) AS currency
  FROM erp_item_prices WHERE price_list = 'Standard Selling' GROUP BY item_code
), prices AS (
  SELECT CASE WHEN e.item_code IS NOT NULL THEN 'update' ELSE 'insert' END AS action
  FROM priced p LEFT JOIN existing e ON e.item_code = p.item_code
), listings AS (
  SELECT CASE WHEN (CASE WHEN action = 'update' THEN existing_code ELSE code END)
                   IN (SELECT item_code FROM erp_items WHERE website_item IS NOT NULL)
              THEN 'update' ELSE 'insert' END AS action
  FROM plan
), counted AS (
  SELECT 'item' AS entity, action, count(*) AS n FROM plan GROUP BY action
  UNION ALL SELECT 'variant', action, count(*) FROM vplan GROUP BY action
  UNION ALL SELECT 'price', action, count(*) FROM prices GROUP BY action
  UNION ALL SELECT 'listing', action, count(*) FROM listings GROUP BY action
  UNION ALL SELECT 'product', 'degraded', count(*) FROM deg
  UNION ALL SELECT 'product', 'seen', count(*) FROM plan
)
SELECT entity, action, CAST(n AS BIGINT) AS n FROM counted WHERE n > 0
