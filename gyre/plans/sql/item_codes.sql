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
, c AS (SELECT *, coalesce(nullif(regexp_replace(regexp_replace(lower(regexp_replace(coalesce(coalesce(nullif(handle, ''), nullif(regexp_extract(id, '([0-9]+)$', 1), ''), title), ''), '^\s+|\s+$', '', 'g')), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), ''), 'item') AS code, (n_var > 1 AND len(real_options) > 0) AS tmpl FROM p)
SELECT id AS product_id, CAST(NULL AS VARCHAR) AS variant_id, code AS item_code FROM c
UNION ALL
SELECT id, e.node.id,
       code || '-' || CASE WHEN regexp_replace(coalesce(e.node.sku, ''), '^\s+|\s+$', '', 'g') <> ''
                           THEN coalesce(nullif(regexp_replace(regexp_replace(lower(regexp_replace(coalesce(e.node.sku, ''), '^\s+|\s+$', '', 'g')), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), ''), 'item') ELSE regexp_extract(e.node.id, '([0-9]+)$', 1) END
FROM c, unnest(c.variants.edges) AS t(e) WHERE tmpl AND e.node IS NOT NULL
