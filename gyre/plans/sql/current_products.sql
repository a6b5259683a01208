WITH cp AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, status ASC NULLS FIRST) AS rn_,
           count(*) OVER (PARTITION BY id) AS n_versions
    FROM shop_products) WHERE rn_ = 1 AND status = 'ACTIVE'
), gifts AS (
  SELECT 'gid://shopify/Product/' || product_id AS gid, coalesce(recurring, false) AS recurring FROM gift_products
), p AS (
  SELECT cp.*, g.gid IS NOT NULL AS is_gift, coalesce(g.recurring, false) AS is_recurring,
         len(list_filter(coalesce(variants.edges, []), lambda e: e.node IS NOT NULL)) AS n_var,
         list_filter(list_transform(coalesce(options, []), lambda o: coalesce(o.name, '')), lambda n: n <> 'Title') AS real_options,
         regexp_replace(productType, '^\s+|\s+$', '', 'g') AS ptype
  FROM cp LEFT JOIN gifts g ON g.gid = cp.id
)
SELECT id AS product_id, title, handle, status, is_gift, is_recurring, CAST(n_var AS BIGINT) AS n_variants,
       CAST(n_versions AS BIGINT) AS n_versions FROM p
