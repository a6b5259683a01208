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
), sl AS (
  SELECT l.order_id, l.pos AS line_pos,
         coalesce(v.item_code, p.item_code) AS item_code,
         coalesce(v.item_code, p.item_code) IS NOT NULL AS resolved,
         CAST(CASE WHEN l.n.quantity IS NULL OR l.n.quantity = 0 THEN 1 ELSE l.n.quantity END AS DECIMAL(20,6)) AS qty,
         round(CAST(coalesce(try_cast(l.n.discountedTotalSet.shopMoney.amount AS DECIMAL(20,6)), 0) AS DECIMAL(38,12))
               / CASE WHEN l.n.quantity IS NULL OR l.n.quantity = 0 THEN 1 ELSE l.n.quantity END, 6) AS rate,
         coalesce(try_cast(l.n.discountedTotalSet.shopMoney.amount AS DECIMAL(20,6)), 0) AS line_total
  FROM lines l JOIN cur c ON c.id = l.order_id
  LEFT JOIN lk v ON v.kind = 'variant' AND v.source_id = l.n.variant.id
  LEFT JOIN lk p ON p.kind = 'product' AND p.source_id = l.n.product.id AND l.n.product.id <> ''
  WHERE c.displayFinancialStatus IN ('PAID', 'PARTIALLY_PAID')
    AND (l.n.product.id IN (SELECT gid FROM gifts)) IS NOT TRUE
), so AS (
  SELECT c.id AS shopify_order_id, c.name AS shopify_order_name,
         coalesce((SELECT min(name) FROM erp_customers e WHERE e.shopify_customer_id = c.customer.id), 'Shopify Guest') AS customer,
         coalesce(substr(c.processedAt, 1, 10), substr(c.createdAt, 1, 10), '') AS transaction_date,
         coalesce(nullif(c.totalPriceSet.shopMoney.currencyCode, ''), nullif(c.currencyCode, ''), 'CAD') AS currency,
         count(*) AS n_items, sum(sl.line_total) AS total_amount
  FROM cur c JOIN sl ON sl.order_id = c.id AND sl.resolved
  GROUP BY ALL
)
SELECT substr(transaction_date, 1, 4) AS year, currency, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(total_amount) AS DOUBLE) AS amount, CAST(count(*) FILTER (WHERE customer = 'Shopify Guest') AS BIGINT) AS n_guest
FROM so GROUP BY 1, 2
