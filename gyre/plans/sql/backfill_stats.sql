WITH cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC,
           displayFinancialStatus ASC NULLS FIRST) AS rn_
    FROM shop_orders) WHERE rn_ = 1
),
gifts AS (
  SELECT 'gid://shopify/Product/' || product_id AS gid, coalesce(recurring, false) AS recurring
  FROM gift_products
),
lines AS (
  SELECT c.id AS order_id, CAST(t.i - 1 AS BIGINT) AS pos, t.e.node AS n
  FROM cur c, unnest(c.lineItems.edges) WITH ORDINALITY AS t(e, i)
),
gl AS (
  SELECT l.*, g.recurring FROM lines l JOIN gifts g ON l.n.product.id = g.gid
),
tips AS (
  SELECT order_id, arg_min(n, pos) AS tn, min(pos) AS tip_pos, count(*) AS n_tip
  FROM lines
  WHERE n.product IS NULL
    AND starts_with(lower(regexp_replace(coalesce(n.name, ''), '^\s+|\s+$', '', 'g')), 'tip')
  GROUP BY order_id
),
ngl AS (SELECT order_id, count(*) AS n_gift, min(pos) AS first_pos FROM gl GROUP BY order_id),
gate AS (
  SELECT c.id AS order_id,
         CASE WHEN coalesce(c.test, false) THEN 'test'
              WHEN coalesce(upper(regexp_replace(c.displayFinancialStatus, '^\s+|\s+$', '', 'g')), '')
                   NOT IN ('PAID', 'PARTIALLY_PAID') THEN 'unpaid'
              WHEN coalesce(ngl.n_gift, 0) = 0 THEN 'not_gift'
              ELSE 'kept' END AS reason,
         coalesce(ngl.n_gift, 0) AS n_gift
  FROM cur c LEFT JOIN ngl ON ngl.order_id = c.id
),
lk AS (
  SELECT kind, source_id, min(item_code) AS item_code FROM (
    SELECT 'variant' AS kind, shopify_variant_id AS source_id, item_code FROM erp_items
    WHERE shopify_product_id IS NOT NULL AND shopify_product_id <> '' AND shopify_variant_id IS NOT NULL AND shopify_variant_id <> ''
    UNION ALL
    SELECT 'product', shopify_product_id, item_code FROM erp_items
    WHERE shopify_product_id IS NOT NULL AND shopify_product_id <> '' AND (shopify_variant_id IS NULL OR shopify_variant_id = '') AND has_variants = 0
  ) GROUP BY kind, source_id
), ml AS (
  SELECT l.order_id,
         count(*) AS n_shop,
         count(*) FILTER (WHERE v.item_code IS NOT NULL OR p.item_code IS NOT NULL) AS n_resolved
  FROM lines l
  LEFT JOIN lk v ON v.kind = 'variant' AND v.source_id = l.n.variant.id
  LEFT JOIN lk p ON p.kind = 'product' AND p.source_id = l.n.product.id AND l.n.product.id <> ''
  WHERE (l.n.product.id IN (SELECT gid FROM gifts)) IS NOT TRUE
  GROUP BY l.order_id
), act AS (
  SELECT CASE WHEN coalesce(c.displayFinancialStatus IN ('PAID', 'PARTIALLY_PAID'), false) = false THEN 'skipped_unpaid'
              WHEN c.id IN (SELECT shopify_order_id FROM erp_sales_orders WHERE shopify_order_id IS NOT NULL) THEN 'skipped_existing'
              WHEN coalesce(ml.n_shop, 0) = 0 THEN 'skipped_gift_only'
              WHEN ml.n_resolved = 0 THEN 'skipped_no_item'
              ELSE 'created' END AS action
  FROM cur c LEFT JOIN ml ON ml.order_id = c.id
)
SELECT 'seen' AS action, CAST(count(*) AS BIGINT) AS n FROM act
UNION ALL
SELECT a, CAST((SELECT count(*) FROM act WHERE action = a) AS BIGINT)
FROM (VALUES ('skipped_unpaid'), ('skipped_existing'), ('skipped_gift_only'), ('skipped_no_item'), ('created')) AS t(a)
