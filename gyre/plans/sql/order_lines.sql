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
x AS (SELECT 1)
SELECT l.order_id, l.pos AS line_pos, l.n.id AS line_id, coalesce(l.n.product.id, '') AS product_id,
       l.n.variant.id AS variant_id,
       CAST(CASE WHEN l.n.quantity IS NULL OR l.n.quantity = 0 THEN 1 ELSE l.n.quantity END AS DOUBLE) AS quantity,
       CAST(coalesce(try_cast(l.n.discountedTotalSet.shopMoney.amount AS DECIMAL(20,6)), 0) AS DOUBLE) AS line_total,
       CAST(round(CAST(coalesce(try_cast(l.n.discountedTotalSet.shopMoney.amount AS DECIMAL(20,6)), 0) AS DECIMAL(38,12))
             / CASE WHEN l.n.quantity IS NULL OR l.n.quantity = 0 THEN 1 ELSE l.n.quantity END, 6) AS DOUBLE) AS rate,
       coalesce(nullif(c.totalPriceSet.shopMoney.currencyCode, ''), nullif(c.currencyCode, ''), 'CAD') AS currency,
       (l.n.product.id IN (SELECT gid FROM gifts)) IS TRUE AS is_gift,
       coalesce(c.processedAt, c.createdAt) AS processed_at,
       coalesce(c.test, false) AS test
FROM lines l JOIN cur c ON c.id = l.order_id
