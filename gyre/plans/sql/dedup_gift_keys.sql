WITH r AS (
  SELECT *, row_number() OVER () AS rid FROM shop_orders
), gifts AS (
  SELECT 'gid://shopify/Product/' || product_id AS gid FROM gift_products
), lines AS (
  SELECT r.rid, CAST(t.i - 1 AS BIGINT) AS pos, t.e.node AS n
  FROM r, unnest(r.lineItems.edges) WITH ORDINALITY AS t(e, i)
), gl AS (
  SELECT l.* FROM lines l JOIN gifts g ON l.n.product.id = g.gid
), tips AS (
  SELECT rid, arg_min(n, pos) AS tn FROM lines
  WHERE n.product IS NULL AND starts_with(lower(regexp_replace(coalesce(n.name, ''), '^\s+|\s+$', '', 'g')), 'tip')
  GROUP BY rid
), first_gift AS (
  SELECT rid, min(pos) AS first_pos FROM gl GROUP BY rid
), fact AS (
  SELECT r.id AS shopify_order_id, gl.n.id AS shopify_line_item_id, r.landed_at,
         coalesce(r.displayFinancialStatus, '') AS financial_status,
         coalesce(try_cast(gl.n.discountedTotalSet.shopMoney.amount AS DECIMAL(20,6)), 0)
           + CASE WHEN gl.pos = f.first_pos AND tips.rid IS NOT NULL
                  THEN coalesce(try_cast(tips.tn.discountedTotalSet.shopMoney.amount AS DECIMAL(20,6)), 0) ELSE 0 END AS amount
  FROM r JOIN gl ON gl.rid = r.rid JOIN first_gift f ON f.rid = r.rid LEFT JOIN tips ON tips.rid = r.rid
)
SELECT shopify_order_id, shopify_line_item_id, financial_status, CAST(amount AS DOUBLE) AS amount,
       CAST(n_copies AS BIGINT) AS n_copies
FROM (SELECT *, row_number() OVER (PARTITION BY shopify_order_id, shopify_line_item_id
                                   ORDER BY landed_at DESC, financial_status ASC, amount ASC) AS rn,
             count(*) OVER (PARTITION BY shopify_order_id, shopify_line_item_id) AS n_copies
      FROM fact)
WHERE rn = 1
