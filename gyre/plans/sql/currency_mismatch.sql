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
fact AS (
  SELECT c.id AS shopify_order_id, gl.n.id AS shopify_line_item_id, c.name AS shopify_order_name,
         gl.pos AS line_pos, coalesce(c.customer.id, '') AS donor_customer_id,
         coalesce(strftime(try_cast(c.processedAt AS TIMESTAMPTZ), '%Y-%m-%d'), substr(c.processedAt, 1, 10), '') AS donation_date,
         coalesce(try_cast(gl.n.discountedTotalSet.shopMoney.amount AS DECIMAL(20,6)), 0)
           + CASE WHEN gl.pos = ngl.first_pos AND tips.order_id IS NOT NULL
                  THEN coalesce(try_cast(tips.tn.discountedTotalSet.shopMoney.amount AS DECIMAL(20,6)), 0) ELSE 0 END AS amount,
         coalesce(nullif(upper(gl.n.discountedTotalSet.shopMoney.currencyCode), ''), upper(c.currencyCode), '') AS currency,
         coalesce(try_cast(gl.n.discountedTotalSet.presentmentMoney.amount AS DECIMAL(20,6)), 0)
           + CASE WHEN gl.pos = ngl.first_pos AND tips.order_id IS NOT NULL
                  THEN coalesce(try_cast(tips.tn.discountedTotalSet.presentmentMoney.amount AS DECIMAL(20,6)), 0) ELSE 0 END AS amount_presentment,
         coalesce(nullif(upper(gl.n.discountedTotalSet.presentmentMoney.currencyCode), ''), upper(c.presentmentCurrencyCode), '') AS currency_presentment,
         CASE WHEN gl.recurring OR contains(lower(coalesce(gl.n.name, '')), 'recurring') THEN 'Recurring' ELSE 'One-time' END AS donation_type,
         coalesce(gl.n.product.title, '') AS campaign,
         gl.n.variant.title AS tier,
         (gl.pos = ngl.first_pos AND tips.order_id IS NOT NULL) AS includes_tip,
         coalesce(c.displayFinancialStatus, '') AS financial_status,
         gl.n.product.tags AS product_tags, c.tags AS order_tags, c.processedAt AS processed_at,
         tips.tn AS tn, c.currencyCode AS cc, c.presentmentCurrencyCode AS pcc
  FROM cur c
  JOIN gate ON gate.order_id = c.id AND gate.reason = 'kept'
  JOIN gl ON gl.order_id = c.id
  JOIN ngl ON ngl.order_id = c.id
  LEFT JOIN tips ON tips.order_id = c.id
)
, sides AS (
  SELECT shopify_order_id, shopify_line_item_id, 'shop' AS side, currency AS gift_currency,
         coalesce(nullif(upper(tn.discountedTotalSet.shopMoney.currencyCode), ''), upper(cc), '') AS tip_currency
  FROM fact WHERE includes_tip
  UNION ALL
  SELECT shopify_order_id, shopify_line_item_id, 'presentment', currency_presentment,
         coalesce(nullif(upper(tn.discountedTotalSet.presentmentMoney.currencyCode), ''), upper(pcc), '')
  FROM fact WHERE includes_tip
)
SELECT * FROM sides WHERE gift_currency IS DISTINCT FROM tip_currency
