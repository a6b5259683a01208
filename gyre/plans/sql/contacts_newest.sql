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
  SELECT c.id AS order_id, coalesce(c.customer.id, '') AS customer_id, c.processedAt,
         try_cast(c.processedAt AS TIMESTAMPTZ) AS ts,
         nullif(regexp_replace(c.customer.firstName, '^\s+|\s+$', '', 'g'), '') AS fn, nullif(regexp_replace(c.customer.lastName, '^\s+|\s+$', '', 'g'), '') AS ln,
         lower(nullif(regexp_replace(coalesce(nullif(c.customer.email, ''), c.email), '^\s+|\s+$', '', 'g'), '')) AS email,
         CASE WHEN nullif(regexp_replace(c.customer.defaultAddress.company, '^\s+|\s+$', '', 'g'), '') IS NOT NULL THEN 'Organization' ELSE 'Individual' END AS donor_type
  FROM cur c JOIN gate g ON g.order_id = c.id AND g.reason = 'kept'
), k2 AS (
  SELECT *, coalesce(nullif(concat_ws(' ', fn, ln), ''),
                     CASE WHEN contains(email, '@') THEN nullif(split_part(email, '@', 1), '') END,
                     nullif(customer_id, ''), 'Unknown Donor') AS donor_name FROM k
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC NULLS LAST, order_id DESC) AS rn,
         count(*) OVER (PARTITION BY customer_id) AS n
  FROM k2 WHERE customer_id <> ''
)
SELECT customer_id AS contact_key, order_id AS source_order_id, donor_name, email, donor_type, CAST(n AS BIGINT) AS n_orders
FROM ranked WHERE rn = 1
UNION ALL
SELECT 'guest:' || order_id, order_id, donor_name, email, donor_type, CAST(1 AS BIGINT) FROM k2 WHERE customer_id = ''
