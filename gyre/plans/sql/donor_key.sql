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
d AS (
  SELECT c.id AS order_id, coalesce(c.customer.id, '') AS customer_id,
         nullif(regexp_replace(c.customer.firstName, '^\s+|\s+$', '', 'g'), '') AS first_name,
         nullif(regexp_replace(c.customer.lastName, '^\s+|\s+$', '', 'g'), '') AS last_name,
         lower(nullif(regexp_replace(coalesce(nullif(c.customer.email, ''), c.email), '^\s+|\s+$', '', 'g'), '')) AS email,
         nullif(regexp_replace(c.customer.phone, '^\s+|\s+$', '', 'g'), '') AS phone,
         nullif(regexp_replace(c.customer.defaultAddress.address1, '^\s+|\s+$', '', 'g'), '') AS address1,
         nullif(regexp_replace(c.customer.defaultAddress.city, '^\s+|\s+$', '', 'g'), '') AS city,
         nullif(regexp_replace(coalesce(nullif(c.customer.defaultAddress.provinceCode, ''), c.customer.defaultAddress.province), '^\s+|\s+$', '', 'g'), '') AS province,
         nullif(regexp_replace(c.customer.defaultAddress.country, '^\s+|\s+$', '', 'g'), '') AS country,
         nullif(regexp_replace(c.customer.defaultAddress.zip, '^\s+|\s+$', '', 'g'), '') AS postal_code,
         nullif(regexp_replace(c.customer.defaultAddress.company, '^\s+|\s+$', '', 'g'), '') AS company
  FROM cur c
),
donor AS (
  SELECT *, coalesce(nullif(concat_ws(' ', first_name, last_name), ''),
                     CASE WHEN contains(email, '@') THEN nullif(split_part(email, '@', 1), '') END,
                     nullif(customer_id, ''), 'Unknown Donor') AS donor_name,
         lower(trim(concat_ws(' ', first_name, last_name))) AS nm, trim(phone) AS ph
  FROM d
)
SELECT order_id,
       CASE WHEN email IS NOT NULL THEN 'email:' || lower(email)
            WHEN nm <> '' OR ph IS NOT NULL THEN 'name:' || nm || CASE WHEN ph IS NOT NULL THEN '|' || ph ELSE '' END
            WHEN customer_id <> '' THEN 'cust:' || customer_id
            ELSE 'name:' || donor_name END AS donor_key
FROM donor
