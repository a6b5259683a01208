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
k AS (
  SELECT c.id AS order_id, coalesce(c.customer.id, '') AS customer_id, try_cast(c.processedAt AS TIMESTAMPTZ) AS ts
  FROM cur c JOIN gate g ON g.order_id = c.id AND g.reason = 'kept'
), ex AS (
  SELECT shopify_customer_id AS cid, min(name) AS existing_contact FROM erp_contacts
  WHERE shopify_customer_id IS NOT NULL AND shopify_customer_id <> '' GROUP BY 1
), r AS (
  SELECT k.*, ex.existing_contact,
         row_number() OVER (PARTITION BY k.customer_id ORDER BY k.ts ASC NULLS LAST, k.order_id ASC) AS rn
  FROM k LEFT JOIN ex ON ex.cid = k.customer_id AND k.customer_id <> ''
)
SELECT order_id, customer_id, existing_contact,
       CASE WHEN customer_id = '' THEN 'created'
            WHEN existing_contact IS NOT NULL THEN 'reused'
            WHEN rn = 1 THEN 'created' ELSE 'reused_new' END AS action
FROM r
